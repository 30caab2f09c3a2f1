"""Test PII masking against reference regexes and directly computed mutual information.

All addresses, numbers and names in this file are synthetic.
"""

import re
from collections import Counter
from math import log
from random import Random

from starcast.llm.sanitization import SanitizationPolicy, sanitize
from tests.llm.support import (
    collect_and_check_passthrough,
    edge_case_rows,
    get_executed_plan,
    random_text,
    table,
    add_conflicting_columns,
)
from tests.support.sessions import session_with_low_limits

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_spans(row: dict) -> list[tuple[str, int, int]]:
    return [(span["kind"], span["start"], span["end"]) for span in row["spans"]]


def test_pii_spans_match_reference_regexes(spark):
    rng = Random(3)
    fragments = [
        *"a_.@-+ 1(🙂é\n",
        "x@y.z",
        "10.0.0.1",
        "256",
        "007",
        "+1 (555) 010-9999",
    ]
    fragments += ["4111 1111 1111 1111", "4111111111111112", "+30569309025904"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 12)))) for n in range(1500)
    ]
    rows += edge_case_rows("a@b.c_d@e.f") + [(-9, "🙂 +30569309025904, at 10.0.0.1.")]
    docs = add_conflicting_columns(table(spark, rows), "spans", "sanitized")
    result = sanitize(docs, SanitizationPolicy(min_support=10**6))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_executed_plan(result))
    actual = collect_and_check_passthrough(result)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert {kind for row in actual for kind, _, _ in get_spans(row)} == set(
        PII_PATTERNS
    )
    for row in actual:
        assert get_spans(row) == find_pii_spans(row["text"]), row["text"]
        assert (row["sanitized"] == row["text"]) == (not row["spans"])
    assert {"🙂 [phone], at [ip].", "[email][email]"} <= {
        row["sanitized"] for row in actual
    }


def test_handles_long_tokens_and_many_matches(spark):
    text = f"{'a' * 300_000} {'1' * 300_000} @ {'x.' * 100_000} u@{'d.' * 20_000}org"
    text += " 10.0.0.1," * 20_000
    (row,) = sanitize(table(spark, [(1, text)])).collect()
    assert Counter(span.kind for span in row.spans) == {"email": 1, "ip": 20_000}
    assert row.sanitized == text[: text.index("u@")] + "[email]" + " [ip]," * 20_000


def test_masks_only_terms_that_reach_disclosure_threshold(spark):
    rng = Random(4)
    texts = [f"the nurse wrote {random_text(rng, 12)}" for _ in range(300)]
    texts += [f"{random_text(rng, 12)} p{n % 20}@mail.example" for n in range(80)]
    texts += [
        f"{w} Quillon, Kazmarek nurse, ann@mail.example" for w in ("the", "wrote", "in")
    ]
    texts += ["Zorblat only@mail.example"] * 150 + ["Yelwin once@mail.example"]
    texts += ["Kazmarek without any address"]
    actual = (
        sanitize(table(session_with_low_limits(spark), list(enumerate(texts))))
        .toArrow()
        .to_pylist()
    )

    terms_by_doc = [set(re.findall(r"\w+", text.lower())) for text in texts]

    def discloses_entity(term: str, entity: str) -> bool:
        entity_doc_ids = [n for n, text in enumerate(texts) if entity in text.split()]
        cooccurrences = [texts[n] for n in entity_doc_ids if term in terms_by_doc[n]]
        p_entity = len(entity_doc_ids) / len(texts)
        p_entity_given_term = len(cooccurrences) / sum(
            term in doc_terms for doc_terms in terms_by_doc
        )
        return len(cooccurrences) >= 2 and log(
            p_entity_given_term / p_entity
        ) >= 0.9 * -log(p_entity)

    for row in actual:
        expected = find_pii_spans(row["text"])
        for _, start, end in list(expected):
            words = re.finditer(r"\w+", row["text"][:start].lower())
            entity = row["text"][start:end]
            expected += [
                ("term", *word.span())
                for word in words
                if discloses_entity(word[0], entity)
            ]
        assert get_spans(row) == sorted(expected, key=lambda span: span[1])
    sanitized = {row["sanitized"] for row in actual}
    assert {"the [removed], ka* nurse, [email]", "[removed] [email]"} <= sanitized
    assert {"Yelwin [email]", texts[-1]} <= sanitized


def test_singleton_identifiers_use_domain_and_kind_statistics(spark):
    expected = {
        f"the Oncology p{n}@ward.example": "the [removed] [email]" for n in range(3)
    }
    expected |= {
        f"the Hotline +1 555 010 999{n}": "the [removed] [phone]" for n in range(3)
    }
    expected |= {
        f"the shop q{n}@shop{n}.example": "the shop [email]" for n in range(30)
    }
    expected |= {f"the shop {n}": f"the shop {n}" for n in range(300)}
    expected["Oncology without any address"] = "Oncology without any address"
    actual = sanitize(table(spark, list(enumerate(expected))))
    assert dict(actual.select("text", "sanitized").collect()) == expected


def test_empty_table(spark):
    assert sanitize(table(spark, [])).count() == 0
