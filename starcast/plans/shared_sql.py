"""Common table expressions (CTEs) shared by the DuckDB queries in the ``*_sql`` modules.

They implement the definitions step by step, with one row per word and per class, and share no
logic with the Spark jobs. Each fragment documents the tables it requires and defines.
"""

from starcast.functions.stemming import (
    DERIVATIONAL_SUFFIXES,
    DOUBLE_SUFFIXES,
    PREFIXES,
    RESIDUAL_SUFFIXES,
)

TOKENS_EXPR = r"""regexp_extract_all(
    lower(coalesce(text, '')), '[\p{L}\p{N}_]+(?:[''’.][\p{L}\p{N}_]+)*')"""

# Each of these CTEs defines texts(doc_id, text, ...).
REVIEW_TEXTS_CTE = "texts AS (SELECT review_id AS doc_id, * FROM reviews)"
EVENT_TEXTS_CTE = "texts AS (SELECT DISTINCT event_id AS doc_id, * FROM review_feed)"
VALID_LINES_SQL = """
    SELECT line_id AS doc_id, category, split, line[1]::INT AS stars, line[3:] AS text
    FROM review_lines WHERE regexp_matches(line, '^[1-5],')"""
LINE_TEXTS_CTE = f"texts AS ({VALID_LINES_SQL})"

# Requires texts. Defines tokens and words, both with columns (doc_id, pos, word).
WORDS = f"""
tokens AS (
    SELECT * FROM (
        SELECT doc_id, generate_subscripts(found, 1) AS pos, unnest(found) AS word
        FROM (SELECT doc_id, {TOKENS_EXPR} AS found FROM texts))
    WHERE length(word) <= 255),
words AS (SELECT * FROM tokens ANTI JOIN stop_words USING (word))"""


def _normalize_vowels(stem: str) -> str:
    return rf"regexp_replace({stem}, '([^aeiou])y+', '\1a', 'g')"


def _porter_measure(stem: str) -> str:
    return f"len(regexp_extract_all({_normalize_vowels(stem)}, '[aeiou]+[^aeiou]'))"


def _has_vowel(stem: str) -> str:
    return f"regexp_matches({_normalize_vowels(stem)}, '[aeiou]')"


def _ends_with_cvc(stem: str) -> str:
    return f"regexp_matches({stem}, '([^aeiouy]|[aeiou]y)[aeiouy][^aeiouwxy]$')"


def _build_suffix_step(
    source: str, replacements: dict[str, str], min_measure: int
) -> str:
    cases = "".join(
        f"""
        WHEN ends_with(s, '{suffix}') AND {_porter_measure(f"left(s, -{len(suffix)})")} >= {min_measure}
        THEN left(s, -{len(suffix)}) || '{replacements[suffix]}'"""
        for suffix in sorted(replacements, key=len, reverse=True)
    )
    return f"SELECT word, CASE {cases} ELSE s END AS s FROM {source}"


def build_stem_ctes(source: str) -> str:
    """Build CTEs defining stems(word, stem) from a table with a lowercase ``word`` column."""
    return f"""
unprefixed AS (
    SELECT DISTINCT word, regexp_replace(word, '^({"|".join(PREFIXES)})', '') AS s FROM {source}),
singular AS (
    SELECT word, CASE
        WHEN s LIKE '%_sses' OR s LIKE '%_ies' THEN left(s, -2)
        WHEN s LIKE '%s' AND s NOT LIKE '%ss' THEN left(s, -1)
        ELSE s END AS s
    FROM unprefixed),
uninflected AS (
    SELECT word, CASE
        WHEN s LIKE '%_eed' THEN if({_porter_measure("left(s, -3)")} > 0, left(s, -1), s)
        WHEN bare = s OR NOT {_has_vowel("bare")} THEN s
        WHEN regexp_matches(bare, '(?s).(at|bl|iz)$') THEN bare || 'e'
        WHEN bare[-1] = bare[-2] AND bare[-1] NOT IN ('l', 's', 'z') THEN left(bare, -1)
        WHEN {_porter_measure("bare")} = 1 AND {_ends_with_cvc("bare")} THEN bare || 'e'
        ELSE bare END AS s
    FROM (SELECT *, regexp_replace(s, '(ed|ing)$', '') AS bare FROM singular)),
step_1 AS (
    SELECT word, if(s LIKE '%y' AND {_has_vowel("left(s, -1)")}, left(s, -1) || 'i', s) AS s
    FROM uninflected),
step_2 AS ({_build_suffix_step("step_1", DOUBLE_SUFFIXES, 1)}),
step_3 AS ({_build_suffix_step("step_2", DERIVATIONAL_SUFFIXES, 1)}),
step_4 AS ({_build_suffix_step("step_3", dict.fromkeys(RESIDUAL_SUFFIXES, ""), 2)}),
step_5 AS (
    SELECT word, if(
        s LIKE '%e' AND {_porter_measure("s")} > {_ends_with_cvc("left(s, -1)")}::INT, left(s, -1), s) AS s
    FROM step_4),
stems AS (
    SELECT word, CASE
        WHEN length(word) < 3 THEN word
        WHEN s LIKE '%ll' AND {_porter_measure("s")} > 1 THEN left(s, -1)
        ELSE s END AS stem
    FROM step_5)"""


# Requires texts. Defines stemmed_words(doc_id, pos, word).
STEMMED_WORDS_CTES = f"""{WORDS}, {build_stem_ctes("words")},
stemmed_words AS (
    SELECT doc_id, pos, stem AS word FROM words JOIN stems USING (word) WHERE stem <> '')"""


def build_ngram_ctes(source: str) -> str:
    """Build CTEs defining grams(doc_id, gram_size, start_word, head, tail, term) from words."""
    return f"""
followed AS (
    SELECT doc_id, row_number() OVER text AS start_word, word,
           lead(word) OVER text AS second, lead(word, 2) OVER text AS third
    FROM {source} WINDOW text AS (PARTITION BY doc_id ORDER BY pos)),
grams AS (
    SELECT *, concat_ws(' ', head, tail) AS term FROM (
        SELECT doc_id, 1 AS gram_size, start_word, NULL AS head, word AS tail FROM followed
        UNION ALL SELECT doc_id, 2, start_word, word, second FROM followed
        UNION ALL SELECT doc_id, 3, start_word, word || ' ' || second, third FROM followed)
    WHERE tail IS NOT NULL)"""


NGRAMS_CTES = f"{WORDS}, {build_ngram_ctes('words')}"
STEMMED_NGRAMS_CTES = f"{STEMMED_WORDS_CTES}, {build_ngram_ctes('stemmed_words')}"


def build_subset_cte(name: str, condition: str, corpus: str = "0") -> str:
    """Build the CTE ``name``(corpus, doc_id, stars, ...) by filtering texts on ``condition``."""
    return f"{name} AS (SELECT {corpus} AS corpus, * FROM texts WHERE {condition})"


def _llr_cell_term(count: str, row_other: str, column_other: str) -> str:
    expected = f"({count} + {row_other}) * ({count} + {column_other}) / (k11 + k12 + k21 + k22)"
    return f"CASE WHEN {count} > 0 THEN {count} * ln({count} / ({expected})) ELSE 0 END"


# Requires grams and training.
# Defines associations(corpus, gram_size, term, k11, k12, k21, k22, llr).
NGRAM_LLR_CTES = f"""
training_grams AS MATERIALIZED (SELECT corpus, grams.* FROM training JOIN grams USING (doc_id)),
cells AS (
    SELECT corpus, gram_size, term, k11,
           sum(k11) OVER (PARTITION BY corpus, gram_size, head)::BIGINT - k11 AS k12,
           sum(k11) OVER (PARTITION BY corpus, gram_size, tail)::BIGINT - k11 AS k21,
           sum(k11) OVER (PARTITION BY corpus, gram_size)::BIGINT - k11 - k12 - k21 AS k22
    FROM (
        SELECT corpus, gram_size, head, tail, term, count(*) AS k11
        FROM training_grams GROUP BY ALL)),
associations AS (
    SELECT *, greatest(0, 2 * (
        {_llr_cell_term("k11", "k12", "k21")} + {_llr_cell_term("k12", "k11", "k22")}
        + {_llr_cell_term("k21", "k22", "k11")} + {_llr_cell_term("k22", "k21", "k12")})) AS llr
    FROM cells)"""


def vocabulary(
    max_size: int | str = 2, min_support: int | str = 2, min_llr: int | str = 0
) -> str:
    """Build the vocabulary CTEs from grams and training.

    Defines dictionary(corpus, term, ...) and known, which excludes terms with a high document
    frequency.
    """
    return f"""{NGRAM_LLR_CTES},
held AS (
    SELECT corpus, doc_id, term, k11 AS occurrences
    FROM training_grams JOIN associations USING (corpus, gram_size, term)
    WHERE gram_size <= {max_size} AND k11 >= {min_support} AND (gram_size = 1 OR llr >= {min_llr})),
dictionary AS (
    SELECT *, 100 * df <= 99 * n_docs AS kept,
           row_number() OVER (PARTITION BY corpus ORDER BY term) - 1 AS term_id
    FROM (SELECT corpus, term, occurrences, count(DISTINCT doc_id) AS df FROM held GROUP BY ALL)
    JOIN (SELECT corpus, count(DISTINCT doc_id) AS n_docs FROM held GROUP BY ALL) USING (corpus)),
known AS (SELECT * FROM dictionary WHERE kept)"""


STORED_VOCABULARY_CTE = """
known AS (SELECT 0 AS corpus, * FROM saved_dictionary JOIN saved_frequencies USING (term_id))"""


def weights(name: str, documents: str, max_size: int = 3) -> str:
    """Build the TF-IDF CTE for ``documents`` from grams and known.

    Defines ``name``(corpus, doc_id, term, term_id, df, tf, weight).
    """
    return f"""
{name} AS (
    SELECT corpus, doc_id, term, term_id, df, tf, sqrt(tf) * (1 + ln(n_docs / (df + 1))) AS weight
    FROM (
        SELECT corpus, doc_id, term, count(*) AS tf FROM {documents} JOIN grams USING (doc_id)
        WHERE gram_size <= {max_size} GROUP BY ALL)
    JOIN known USING (corpus, term))"""


# Each of these fragments defines sums(corpus, term_id, class, total) and classes(corpus, class).
FITTED_CLASS_WEIGHTS_CTES = """
sums AS (
    SELECT corpus, term_id, stars AS class, sum(weight) AS total
    FROM training JOIN training_weights USING (corpus, doc_id) GROUP BY ALL),
classes AS (SELECT DISTINCT corpus, stars AS class FROM training)"""
STORED_CLASS_WEIGHTS_CTES = """
sums AS (SELECT 0 AS corpus, term_id, stars AS class, total FROM saved_class_weights),
classes AS (SELECT DISTINCT corpus, class FROM sums)"""


def log_weights(alpha: int | str = 1) -> str:
    """Build the naive Bayes log-weight CTEs from known, sums and classes.

    Defines labels (one row per class) and model (one row per class and term).
    """
    return f"""
labels AS (
    SELECT corpus, class, coalesce(n_terms, 0) AS n_terms, coalesce(own, 0) AS in_class,
           sum(coalesce(own, 0)) OVER (PARTITION BY corpus) - in_class AS elsewhere,
           (row_number() OVER (PARTITION BY corpus ORDER BY class) - 1)::INT AS label_id
    FROM classes
    LEFT JOIN (SELECT corpus, class, sum(total) AS own FROM sums GROUP BY ALL) USING (corpus, class)
    LEFT JOIN (SELECT corpus, count(DISTINCT term_id) AS n_terms FROM sums GROUP BY ALL)
        USING (corpus)),
model AS (
    SELECT corpus, class, label_id, term, term_id, coalesce(total, 0) AS total,
           ln((coalesce(total, 0) + {alpha}) / (in_class + {alpha} * n_terms)) AS standard,
           -ln((sum(coalesce(total, 0)) OVER (PARTITION BY corpus, term_id) - coalesce(total, 0)
                + {alpha}) / (elsewhere + {alpha} * n_terms)) AS complement
    FROM known JOIN labels USING (corpus) LEFT JOIN sums USING (corpus, term_id, class))"""


def build_argmax_cte(
    name: str, scores_table: str, score: str = "standard_score"
) -> str:
    """Build the CTE ``name`` with each document's top-scoring row; ties go to the lowest class."""
    return f"""
{name} AS (
    SELECT *, class AS predicted FROM (
        SELECT * FROM {scores_table}
        QUALIFY {score} >= max({score}) OVER (PARTITION BY corpus, doc_id) - 1e-9)
    QUALIFY class = min(class) OVER (PARTITION BY corpus, doc_id))"""


# Requires tested, tested_weights, labels and model.
# Defines scores (one row per document and class) and predictions.
PREDICTIONS_CTES = f"""
scores AS (
    SELECT tested.*, class, label_id, n_terms, coalesce(n_known, 0)::INT AS n_known,
           coalesce(standard, 0) AS standard_score, coalesce(complement, 0) AS complement_score
    FROM tested JOIN labels USING (corpus) LEFT JOIN (
        SELECT corpus, doc_id, class, count(*) AS n_known,
               sum(weight * standard) AS standard, sum(weight * complement) AS complement
        FROM tested_weights JOIN model USING (corpus, term_id) GROUP BY corpus, doc_id, class
    ) USING (corpus, doc_id, class)),
{build_argmax_cte("predictions", "scores")}"""


def build_fitted_bayes_ctes(
    alpha: int | str = 1, scored_size: int = 3, **vocab_params: int | str
) -> str:
    """Build CTEs that fit naive Bayes on ``training`` and score ``tested``. Requires grams."""
    return f"""{vocabulary(**{"min_llr": 1} | vocab_params)},
{weights("training_weights", "training")}, {FITTED_CLASS_WEIGHTS_CTES}, {log_weights(alpha)},
{weights("tested_weights", "tested", scored_size)}, {PREDICTIONS_CTES}"""


# Requires texts. Defines predictions for every text, using the stored model.
STORED_BAYES_CTES = f"""{NGRAMS_CTES}, {build_subset_cte("tested", "true")}, {STORED_VOCABULARY_CTE}, {STORED_CLASS_WEIGHTS_CTES},
{log_weights()}, {weights("tested_weights", "tested", max_size=2)}, {PREDICTIONS_CTES}"""

IS_RATED_TRAIN = "split = 'train' AND stars IS NOT NULL"
IS_RATED_TEST = "split = 'test' AND stars IS NOT NULL"
RMSE_EXPR = "sqrt(avg((predicted - stars) ^ 2))"

LATEST_EVENTS_CTE = """
deciding AS (
    SELECT * FROM review_feed QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY event_at DESC NULLS LAST, event_id DESC) = 1)"""

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
VECTOR_LINE_PATTERN = f" *{_DECIMAL_PATTERN}( +[0-9]+:{_DECIMAL_PATTERN})* *"

# Defines vectors: the rows of vector_lines with a parse status, plus label and features if valid.
PARSED_VECTORS_CTES = f"""
fields AS (
    SELECT *, list_filter(string_split(line, ' '), lambda field: field <> '') AS field
    FROM vector_lines),
numbers AS (
    SELECT *, try_cast(field[1] AS DOUBLE) AS first_number,
           [try_cast(split_part(pair, ':', 1) AS INT) FOR pair IN field[2:]] AS indexes,
           [try_cast(split_part(pair, ':', 2) AS DOUBLE) FOR pair IN field[2:]] AS amounts
    FROM fields),
vectors AS (
    SELECT line_id, category, split, CASE
        WHEN coalesce(field[1], '#') LIKE '#%' THEN 'skipped'
        WHEN regexp_full_match(line, '{VECTOR_LINE_PATTERN}')
            AND isfinite(first_number)
            AND len(indexes) = len(list_filter(indexes, lambda value, i:
                value > if(i = 1, 0, indexes[i - 1]) AND isfinite(amounts[i])))
        THEN 'ok' ELSE 'malformed' END AS status,
        if(status = 'ok', first_number, NULL) AS label,
        if(status = 'ok', list_transform(indexes, lambda value, i:
            struct_pack(feature := value, weight := amounts[i])), NULL) AS features
    FROM numbers)"""


def build_tree_traversal_ctes(model: str) -> str:
    """Build CTEs that route points(point_id, label, features) through the stored model.

    Defines nodes, visits and leaves.
    """
    return f"""
nodes AS (
    SELECT *, feature + threshold + left_id + right_id IS NOT NULL AS is_inner
    FROM saved_tree_nodes WHERE model = '{model}'),
entries AS (SELECT point_id, unnest(features, recursive := true) FROM points),
visits AS (
    SELECT point_id, label, 0 AS n_splits,
           unnest((SELECT list(node_id) FROM nodes WHERE tree_level = 0)) AS node_id
    FROM points
    UNION ALL
    SELECT point_id, label, n_splits + 1, if(coalesce(weight, 0) <= threshold, left_id, right_id)
    FROM visits JOIN nodes USING (node_id) LEFT JOIN entries USING (point_id, feature)
    WHERE is_inner),
leaves AS (SELECT * FROM visits JOIN nodes USING (node_id) WHERE NOT is_inner)"""


# Requires leaves. Defines votes(point_id, label, predicted, n_votes, mean_vote).
VOTES_CTE = """
votes AS (
    SELECT point_id, label, first(prediction ORDER BY n DESC, prediction) AS predicted,
           max(n)::INT AS n_votes, sum(prediction * n) / sum(n) AS mean_vote
    FROM (SELECT point_id, label, prediction, count(*) AS n FROM leaves GROUP BY ALL)
    GROUP BY point_id, label)"""
