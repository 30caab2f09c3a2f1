"""Text analysis for feature extraction: tokenization, stop word removal and stemming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from starcast.functions.stemming import stem_words
from starcast.functions.text import tokenize
from starcast.functions.word_boundaries import boundary_tokens
from starcast.limits import INLINE_ROWS
from starcast.operators.joins import LookupTable
from starcast.staging import stage

# PLAIN extracts runs of letters and digits; BOUNDARIES splits on Unicode word boundaries.
PLAIN, BOUNDARIES = "plain", "boundaries"
TOKENIZERS = {PLAIN: tokenize, BOUNDARIES: boundary_tokens}


class Analyzer:
    """Tokenizes documents, removes stop words and, if ``stemmed``, stems the remaining tokens.

    A stop word list of typical size is inlined, so documents are analyzed without a shuffle. A
    larger list is anti-joined with the tokens. The columns other than ``text`` must uniquely
    identify a document.
    """

    def __init__(
        self, stop_words: DataFrame, stemmed: bool = False, tokenizer: str = PLAIN
    ):
        """``stop_words`` must have a ``word`` column with unique values."""
        if tokenizer not in TOKENIZERS:
            raise ValueError(f"tokenizer must be one of {', '.join(TOKENIZERS)}")
        self.tokenizer = tokenizer
        self.stop_words = stop_words
        self.stemmed = stemmed
        inline_limit = INLINE_ROWS.of(stop_words.sparkSession)
        self._inlined = [
            row.word for row in stop_words.limit(inline_limit + 1).collect()
        ]
        self._lookup = (
            LookupTable(stop_words, ["word"])
            if len(self._inlined) > inline_limit
            else None
        )

    def words(self, documents: DataFrame) -> DataFrame:
        """Replace the ``text`` column with a ``words`` array of analyzed tokens."""
        inline_stop_words = self._inlined if self._lookup is None else []
        tokens = TOKENIZERS[self.tokenizer](col("text"), inline_stop_words)
        analyzed_df = documents.withColumn("words", tokens).drop("text")
        if self._lookup is not None:
            analyzed_df = self.without_stop_words(analyzed_df)
        if self.stemmed:
            return analyzed_df.withColumn("words", stem_words(col("words")))
        return analyzed_df

    def without_stop_words(self, documents: DataFrame) -> DataFrame:
        """Remove stop words from the ``words`` array column."""
        if self._lookup is None:
            filtered_words = F.filter("words", lambda word: ~word.isin(self._inlined))
            return documents.withColumn("words", filtered_words)
        key_columns = documents.drop("words").columns
        tokens_df = stage(
            documents.select(
                *key_columns, posexplode_outer("words").alias("at", "word")
            )
        )
        ordered_tokens = sort_array(
            collect_list(when(col("at") >= 0, struct("at", "word")))
        )
        return (
            self._lookup.join(tokens_df, "left_anti")
            .unionByName(
                tokens_df.filter("nvl(at, 0) = 0").select(key_columns),
                allowMissingColumns=True,
            )
            .groupBy(key_columns)
            .agg(ordered_tokens["word"].alias("words"))
        )
