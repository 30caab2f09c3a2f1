"""Small synthetic tables with edge cases and skewed keys. Malformed lines are synthetic too."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

from tests.support.tables import entries, write_rows

STOP_WORDS = ["the", "a", "was", "not", "it's"]
NEUTRAL_WORDS = "the a was not food rooms service waited place staff microwave mega relational".split()
SENTIMENT_WORDS_BY_STARS = {
    1: ["awful", "dirty"],
    2: ["dirty", "slow"],
    3: ["okay", "slow"],
    4: ["good", "friendly"],
    5: ["amazing", "friendly"],
}
CATEGORIES = ["hotels", "hotels", "arts & crafts", "50%/off: a+b"]
YEARS = [1969, 2020, 2021, 2023]
SPLITS = ["train", "test"]

EDGE_CASE_TEXTS = [
    "",
    "   ",
    "the a was",
    "mega kilos",
    "zzyzx",
    "qwfp arst",
    "echo echo",
    "GOOD FOOD, Good Food; good\tfood",
    "Don't pay $12.50, first-rate.Really it's it’s",
    '"unclosed, quote \\ and \\" more',
    "café café ÜBER 美味しい 🙂 ___ 1,000",
    f"good {'x' * 256} food {'y' * 255} {'y' * 255}",
    "slow " * 700 + "service " * 9,
    "not a\u0085line end",
]

EDGE_CASE_REVIEW_LINES = [
    None,
    "",
    "  ",
    "4",
    "no rating",
    "5.0,ok",
    '"5",ok',
    "0,x",
    "40,x",
    " 3,x",
]
EDGE_CASE_VECTOR_LINES = [
    *(
        None,
        "",
        "  ",
        " # note",
        "4",
        "  4.0   2:1  3:0 ",
        "+1 1:5. 2:-.5 3:2E-3",
        "3.5 1:1",
    ),
    *(
        "7 2:1",
        "-1 2:1",
        "0 2:1",
        "five 1:1",
        "4 0:1",
        "4 3:1 2:1",
        "4 2:1 2:1",
        "4 2:",
        "4 2",
    ),
    *(
        "4 2:NaN",
        "4 2:1e999",
        "1e999 2:1",
        "4\t2:1",
        "4 2147483647:1",
        "4 2147483648:1",
        "4 007:1",
    ),
    *("4 2:1d", "4 2:0x1p3", "4 99999999999999999999:1", "4 2:1 # note"),
]


def write_edge_case_tables(folder: Path) -> str:
    rng = Random(7)
    tables = {
        "stop_words": [{"word": word} for word in STOP_WORDS],
        "reviews": _make_reviews(rng),
        "review_feed": _make_feed_events(rng),
        "review_lines": _make_review_lines(rng),
        "vector_lines": _make_vector_lines(rng),
        "labelled_points": _points(rng),
        "prediction_log": _make_prediction_log(rng),
        "saved_tree_nodes": _make_tree_nodes(rng),
        **_make_bayes_model(rng),
        "new_review_lines": _make_new_lines(rng),
    }
    for name, rows in tables.items():
        write_rows(folder, name, rows)
    return str(folder)


def write_signed_points(folder: Path) -> str:
    """Write 150 training points with many distinct positive and negative feature weights."""
    rng, points = Random(3), []
    for point_id in range(150):
        features = [*rng.sample(range(1, 4), 2), *rng.sample(range(4, 40), 3)]
        weights = {feature: round(rng.uniform(-2, 2), 2) for feature in features}
        label = round(3 + weights.get(1, 0) * 0.7 - weights.get(2, 0) * 0.5)
        point = {"point_id": point_id, "split": "train", "label": float(label)}
        points.append(point | {"features": entries(weights)})
    write_rows(folder, "labelled_points", points)
    return str(folder)


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.08 else value


def _text(rng: Random, stars: int) -> str:
    return " ".join(
        rng.choices(
            NEUTRAL_WORDS + 3 * SENTIMENT_WORDS_BY_STARS[stars], k=rng.randint(1, 14)
        )
    )


def _make_review(rng: Random) -> dict:
    stars = rng.randint(1, 5)
    return {
        "business_id": _maybe_null(rng, rng.choice([7, 7, 7, 8, 9, rng.randrange(40)])),
        "category": _maybe_null(rng, rng.choice(CATEGORIES)),
        "stars": _maybe_null(rng, stars),
        "text": _maybe_null(rng, _text(rng, stars)),
    }


def _make_reviews(rng: Random) -> list[dict]:
    edge_cases = [
        {"text": text, "split": split} for text in EDGE_CASE_TEXTS for split in SPLITS
    ]
    edge_cases += [
        {"text": "two\r\nlines\nhere"},
        {"stars": 0},
        {"stars": 9},
        {"category": ""},
    ]
    edge_cases += [{"category": "boating", "split": "test", "stars": 2}]
    edge_cases += [
        {"category": "wordless", "split": "train", "stars": 4, "text": "the"}
    ]
    edge_cases += [
        {
            "category": "laundry",
            "split": "train",
            "stars": 3,
            "text": f"{word} sent by phone",
        }
        for word in ("okay", "okay", "slow")
    ]
    return [
        {
            "review_id": 3 * index - 50,
            "split": rng.choice(["train", "train", "train", "test"]),
            "posted_at": _maybe_null(rng, datetime(rng.choice(YEARS), 1, 1)),
        }
        | _make_review(rng)
        | overrides
        for index, overrides in enumerate([{}] * 160 + edge_cases)
    ]


def _make_feed_events(rng: Random) -> list[dict]:
    start, events = datetime(2024, 1, 1), []
    for event_id, text in enumerate([None] * 110 + EDGE_CASE_TEXTS):
        kind = (
            rng.choice(["post", "post", "edit", "remove"]) if text is None else "post"
        )
        event = {
            "event_id": event_id,
            "review_id": rng.choice(
                [1, rng.randrange(-10, 90), rng.randrange(-10, 90)]
            ),
            "kind": kind,
            "event_at": _maybe_null(
                rng, start + timedelta(hours=12 * rng.randrange(8))
            ),
            "received_at": start,
        }
        payload = _make_review(rng) | ({} if text is None else {"text": text})
        events.append(event if kind == "remove" else event | payload)
    events += rng.choices(events, k=15) + [events[-7]] * 60
    return rng.sample(events, len(events))


def _make_file_lines(
    rng: Random, make_valid_line, edge_cases: list, categories: list[str]
) -> list[dict]:
    ids = count(100, 7)
    partitions = [(category, split) for category in categories for split in SPLITS]
    return [
        {
            "line_id": next(ids),
            "file_name": f"{split}/{category}/lines.txt",
            "category": category,
            "split": split,
            "line_no": line_no,
            "line": line,
        }
        for category, split in [*partitions, ("boating", "test"), ("pets", "train")]
        for line_no, line in enumerate(
            [*edge_cases, *(make_valid_line(category) for _ in range(25))], start=1
        )
        if line_no == 1 or category == "hotels" or rng.random() < 0.7
    ]


def _make_review_lines(rng: Random) -> list[dict]:
    def make_valid_line(category: str) -> str:
        stars = rng.choice([2, 5] if category == "laundry" else [1, 2, 3, 4, 5])
        return f"{stars},{_text(rng, stars)}" + rng.choice(["", ", sent by phone"])

    edge_cases = [
        "stars,text",
        "stars,text",
        *EDGE_CASE_REVIEW_LINES,
        *(f"5,{text}" for text in EDGE_CASE_TEXTS),
    ]
    return _make_file_lines(
        rng, make_valid_line, edge_cases, ["hotels", "laundry", "50%/off: a+b"]
    )


def _make_new_lines(rng: Random) -> list[dict]:
    rated_lines = [f"{stars},{_text(rng, stars)}" for stars in (1, 2, 3, 4, 5) * 2]
    files = [
        ("clean", "hotels", True, ["stars,text", *rated_lines]),
        ("Clean", "boating", True, rated_lines[:2]),
        ("header only", "hotels", True, ["stars,text"]),
        (
            "mixed",
            "laundry",
            True,
            [*rated_lines, "stars,text", *EDGE_CASE_REVIEW_LINES],
        ),
        (
            "unrated",
            "hotels",
            False,
            ["1,000 words", *(line[2:] for line in rated_lines), *EDGE_CASE_TEXTS],
        ),
        ("unsorted", None, False, ["stars,text", "2, maybe 3", "awful"]),
    ]
    ids = count(-20, 3)
    return [
        {
            "line_id": next(ids),
            "file_name": name,
            "category": category,
            "has_stars": has_stars,
        }
        | {"line_no": line_no, "line": line}
        for name, category, has_stars, lines in files
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_feature_weights(rng: Random, stars: int) -> dict[int, float]:
    features = {rng.choice([stars, stars, 6]), *rng.choices(range(1, 13), k=3)}
    return {
        feature: rng.choice([0.0, 0.5, 1.0, 1.0, 1.5, 2.0])
        for feature in sorted(features)
    }


def _make_vector_lines(rng: Random) -> list[dict]:
    def make_valid_line(_: str) -> str:
        stars = rng.randint(1, 5)
        return " ".join(
            [
                str(stars),
                *(f"{f}:{w}" for f, w in _make_feature_weights(rng, stars).items()),
            ]
        )

    return _make_file_lines(
        rng, make_valid_line, EDGE_CASE_VECTOR_LINES, ["hotels", "services"]
    )


def _points(rng: Random) -> list[dict]:
    vectors = [
        None,
        [],
        entries({3: 0.0}),
        entries({2**31 - 1: 1e-7}),
        entries({1: 1 / 3}),
    ]
    edge_cases = [
        {"features": vector, "split": split} for vector in vectors for split in SPLITS
    ]
    edge_cases += [
        {"label": 3.5, "split": "train"},
        {"features": entries({99: 1.0}), "split": "test"},
    ]
    return [
        {
            "point_id": 2 * index - 21,
            "split": rng.choice(["train", "train", "test"]),
            "label": _maybe_null(rng, float(stars := rng.randint(1, 5))),
            "features": entries(_make_feature_weights(rng, stars)),
        }
        | overrides
        for index, overrides in enumerate([{}] * 120 + edge_cases + edge_cases)
    ]


def _make_prediction_log(rng: Random) -> list[dict]:
    rows = [{"doc_id": 1, "model": "unscored"}]
    rows += [{"doc_id": 2, "model": "once", "stars": 3, "predicted": 2.5}]
    for doc_id in range(60):
        ground_truth = {
            "doc_id": doc_id,
            "category": _maybe_null(rng, rng.choice(CATEGORIES)),
        }
        ground_truth["stars"] = _maybe_null(rng, rng.randint(1, 5))
        prediction = float(rng.randint(0, 5))
        rows += [
            ground_truth | {"model": model, "predicted": prediction}
            for model in ("bayes", "Bayes")
        ]
        rows += [
            ground_truth
            | {"model": "tree", "predicted": _maybe_null(rng, rng.uniform(-1, 6))}
        ]
    return rows[:-1] + [rows[7]] * 90


def _make_tree_nodes(rng: Random) -> list[dict]:
    ids, nodes = count(2**60, 3), []

    def build_subtree(model: str, tree_no: int, level: int, max_depth: int) -> int:
        node = {
            "node_id": next(ids),
            "model": model,
            "tree_no": tree_no,
            "tree_level": level,
        }
        node["prediction"] = rng.uniform(1, 5) if model == "tree" else rng.randint(1, 5)
        nodes.append(node)
        # Some leaves keep a feature and a threshold, but have no children.
        if level < max_depth or rng.random() < 0.2:
            node |= {
                "feature": rng.randint(1, 20),
                "threshold": rng.choice([0, 0.5, 1, 1.5]),
            }
        if level < max_depth:
            node["left_id"] = build_subtree(model, tree_no, level + 1, max_depth)
            node["right_id"] = build_subtree(
                model, tree_no, level + 1, min(max_depth, level + 2)
            )
        return node["node_id"]

    build_subtree("tree", 1, 0, 30)
    for tree_no, max_depth in {1: 6, 2: 0, 4: 9, 5: 3, 9: 5, 11: 4}.items():
        build_subtree("forest", tree_no, 0, max_depth)
    return rng.sample(nodes, len(nodes))


def _make_bayes_model(rng: Random) -> dict[str, list[dict]]:
    """Build saved Naive Bayes model tables with deliberately missing rows.

    The first term has no document frequency, the second has no class weights, and the last
    term ID has no dictionary entry.
    """
    words = sorted(
        {
            *NEUTRAL_WORDS[4:10],
            *(word for group in SENTIMENT_WORDS_BY_STARS.values() for word in group),
        }
    )
    terms = [
        *words,
        *(f"{first} {second}" for first, second in zip(words, words[3:])),
        "café",
        "",
    ]
    ids = range(len(terms) + 1)
    return {
        "saved_dictionary": [
            {"term": term, "term_id": 2 * i} for i, term in enumerate(terms)
        ],
        "saved_frequencies": [
            {
                "term_id": 2 * i,
                "df": rng.randint(1, 90),
                "n_docs": rng.choice([20, 100]),
            }
            for i in ids[1:]
        ],
        "saved_class_weights": [
            {"term_id": 2 * i, "stars": stars, "total": rng.uniform(0.1, 40)}
            for i in ids
            for stars in (2, 3, 5)
            if i != 1 and rng.random() < 0.8
        ],
    }
