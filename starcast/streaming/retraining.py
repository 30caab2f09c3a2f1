"""Streaming job that retrains its model as rated reviews arrive and serves the better model."""

from contextlib import ExitStack
from dataclasses import astuple, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64

from starcast.concurrency import run_concurrently
from starcast.functions.errors import rmse
from starcast.operators.feed import apply_events, get_latest_events, is_live
from starcast.operators.joins import LookupTable
from starcast.operators.rows import (
    create_empty_df,
    create_single_row_df,
    ensure_parallelism,
)
from starcast.operators.vocabulary import BAYES_TERMS
from starcast.plans import inputs
from starcast.sources.keyed_tables import KeyedTable, read_appended
from starcast.sources.models import BayesTables, build_analyzer_tables
from starcast.sources.tables import SCHEMAS
from starcast.sources.versions import VersionStore, Version
from starcast.staging import StagingArea, stage, staging_scope
from starcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_deduplicated_events,
    run_stream,
)

TRIALS_SCHEMA = (
    "model_version int, n_train bigint, n_terms bigint, n_holdout bigint, holdout_rmse double,"
    " live_rmse double, promoted boolean"
)
_PROGRESS_SCHEMA = (
    "live_version int, last_version int, last_n_train bigint, rated_since bigint"
)

# One in every N new reviews in the feed is permanently assigned to the holdout set.
HOLDOUT_EVERY = 5


@dataclass(frozen=True)
class HoldoutEvaluation:
    """Holdout RMSE of a candidate model and of the model that was live when it was trained."""

    model_version: int
    n_train: int
    n_terms: int
    n_holdout: int
    holdout_rmse: float | None
    live_rmse: float | None
    promoted: bool


def stream_retrain_and_swap(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    refit_share: float = 0.05,
) -> DataFrame:
    """Score the review feed, retrain periodically, and promote models that perform better.

    The initial model is trained on the stored training reviews. Once the number of rated events
    since the last fit reaches ``refit_share`` of its training set size, the vocabulary and weights
    are refitted on the current reviews. The candidate is promoted if its RMSE is lower than the
    live model's on the same holdout set. Returns one evaluation row per model, with the live
    model flagged.

    Every candidate is saved in its batch's version. Only promoted models are published to
    ``<output>/models``, so loading from that location always returns the live model.
    """
    with ExitStack() as cleanup:
        handler = _RetrainingHandler(
            spark, source, VersionStore(spark, output), refit_share, cleanup
        )
        columns = handler.events.initial.drop("event_id").columns
        feed = read_deduplicated_events(spark, source, pace, "true", columns)
        run_stream(
            feed, handler.store, handler.take_batch, pace, follow_up=handler.promote
        )
    is_current = col("model_version") == handler.progress().live_version
    return handler.trials().withColumn("is_live", is_current)


@dataclass(frozen=True)
class _Corpus:
    """Tokenized rated reviews, split into training and holdout sets.

    The ``is_stored`` column marks documents with a non-null id that come from the stored reviews
    rather than an event. ``replaced`` holds the ``doc_id`` of every stored review that was edited
    or removed.
    """

    training: DataFrame
    holdout: DataFrame
    replaced: LookupTable | None = None

    def updated(self, replaced_ids: LookupTable, upserts: "_Corpus") -> "_Corpus":
        training = replaced_ids.join(self.training, "left_anti").unionByName(
            upserts.training
        )
        holdout = replaced_ids.join(self.holdout, "left_anti").unionByName(
            upserts.holdout
        )
        return _Corpus(training, holdout, replaced_ids)


class _Scorer:
    """A classifier that is built once and kept in a staging area for reuse across batches."""

    def __init__(self, tables: BayesTables, staging_area: StagingArea):
        self.shelf = staging_area
        self._verdicts = None
        with staging_area.receiving():
            self._classifier = tables.model().classifier()

    def predict(self, documents: DataFrame) -> DataFrame:
        scored = self._classifier.predict(documents, BAYES_TERMS.max_ngram)
        return scored.select(*documents.drop("words").columns, "predicted")

    def error_on(self, corpus: _Corpus) -> float | None:
        """Return the holdout RMSE, reusing cached predictions for unchanged stored reviews."""
        if self._verdicts is None:
            scored = self.predict(corpus.holdout)
            with self.shelf.receiving():
                predictions = self._verdicts = stage(scored)
        else:
            unchanged = corpus.replaced.join(
                self._verdicts.filter("is_stored"), "left_anti"
            )
            predictions = unchanged.unionByName(
                self.predict(corpus.holdout.filter("NOT is_stored"))
            )
        return predictions.agg(rmse()).first()[0]


class _RetrainingHandler:
    """Micro-batch handler that scores events and retrains, evaluates and promotes models.

    The initial model is version 0 of ``models``; a model promoted in batch ``b`` is version
    ``b + 1``. Data shared across batches is staged once and released by ``cleanup`` at the latest.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        store: VersionStore,
        refit_share: float,
        cleanup: ExitStack,
    ):
        self.spark = spark
        self.store = store
        self.refit_share = refit_share
        self.cleanup = cleanup
        self.models = VersionStore(spark, f"{store.location}/models")
        self.analyzer = inputs.load_analyzer(spark, source)
        self.stored_reviews = inputs.reviews(spark, source)
        empty_events = create_empty_df(spark, SCHEMAS["review_feed"])
        self.events = KeyedTable(store, "events", ["review_id"], empty_events)
        self.live: _Scorer | None = None
        if self.models.latest() is None:
            with staging_scope(), self.models.publish(0) as version:
                _, self.live = self._fit_and_try(
                    self._stored_corpus, version, model_version=0
                )

    def trials(self) -> DataFrame:
        """Return the evaluations of the initial model and of candidates in committed batches."""
        initial_evaluation = self.models.version(0).read("trial")
        return initial_evaluation.union(
            read_appended(self.store, "trial", TRIALS_SCHEMA)
        )

    def progress(self) -> Row:
        """Return the cumulative retraining state, so a batch only has to read the last version."""
        if latest := self.store.latest():
            return latest.read("progress").first()
        n_train = self.models.version(0).read("trial").first().n_train
        return create_single_row_df(
            self.spark, (0, 0, n_train, 0), _PROGRESS_SCHEMA
        ).first()

    def take_batch(self, events: DataFrame, version: Version) -> None:
        progress = self.progress()
        if self.live is None:
            self.live = _Scorer(
                BayesTables.load(self.models.current()), self._new_shelf()
            )
        _, promoted_scorer = run_concurrently(
            lambda: self._serve(events, version, progress.live_version),
            lambda: self._learn(events, version, progress),
        )
        if promoted_scorer:
            self.live.shelf.clear()
            self.live = promoted_scorer

    def promote(self) -> None:
        """Publish the last committed batch's model if it was promoted and is not yet published."""
        batch = self.store.current()
        is_pending = self.models.current().number <= batch.number and batch.has("trial")
        if is_pending and batch.read("trial").first().promoted:
            with self.models.publish(batch.number + 1) as version:
                extra_tables = {
                    name: batch.read(name)
                    for name in ("stop_words", "analysis", "trial")
                }
                BayesTables.load(batch).save(version, **extra_tables)

    def _serve(self, events: DataFrame, version: Version, live_version: int) -> None:
        texts = events.filter(is_live()).select(
            "event_id", "review_id", "stars", "text"
        )
        predictions = self.live.predict(self.analyzer.words(texts))
        version.write(
            "predictions", predictions.withColumn("model_version", lit(live_version))
        )

    def _learn(
        self, events: DataFrame, version: Version, progress: Row
    ) -> _Scorer | None:
        """Upsert the events and retrain if due. Return the new scorer if it is promoted."""
        live_version, last_version, n_train, n_pending = progress
        latest_events = stage(get_latest_events(events))
        self.events.upsert(
            version,
            get_latest_events(
                latest_events.unionByName(self.events.read(latest_events))
            ),
        )

        promoted_scorer = None
        n_pending += events.filter(is_live()).filter(inputs.IS_RATED).count()
        if n_pending and n_pending >= self.refit_share * n_train:
            corpus = self._corpus_after(
                get_latest_events(latest_events.unionByName(self.events.read()))
            )
            evaluation, promoted_scorer = self._fit_and_try(
                corpus, version, last_version + 1
            )
            live_version = (
                evaluation.model_version if evaluation.promoted else live_version
            )
            last_version = evaluation.model_version
            n_train = evaluation.n_train
            n_pending = 0
        new_progress = live_version, last_version, n_train, n_pending
        version.write(
            "progress", create_single_row_df(self.spark, new_progress, _PROGRESS_SCHEMA)
        )
        return promoted_scorer

    def _new_shelf(self) -> StagingArea:
        staging_area = StagingArea()
        self.cleanup.callback(staging_area.clear)
        return staging_area

    @cached_property
    def _stored_corpus(self) -> _Corpus:
        with self._new_shelf().receiving():
            return self._analyze(self.stored_reviews, is_stored=True)

    def _corpus_after(self, latest_events: DataFrame) -> _Corpus:
        """Return the corpus with the events applied, tokenizing only the event texts."""
        # Events carry the full review text, so the stored text can be left out of the join.
        review_metadata = self.stored_reviews.withColumn(
            "text", lit(None).cast("string")
        )
        affected_reviews = stage(
            review_metadata.join(latest_events, "review_id", "left_semi")
        )
        upserts = self._analyze(
            apply_events(affected_reviews, latest_events), is_stored=False
        )
        replaced_ids = LookupTable(
            affected_reviews.selectExpr("review_id AS doc_id"), ["doc_id"], lit(1)
        )
        return self._stored_corpus.updated(replaced_ids, upserts)

    def _analyze(self, reviews: DataFrame, is_stored: bool) -> _Corpus:
        is_sampled = pmod(xxhash64("review_id"), lit(HOLDOUT_EVERY)) == 0
        is_holdout = coalesce(expr(inputs.IS_TEST), is_sampled)

        def tokenize(split_df: DataFrame) -> DataFrame:
            is_stored_expr = f"{is_stored} AND review_id IS NOT NULL AS is_stored"
            texts = split_df.selectExpr(
                "review_id AS doc_id", is_stored_expr, "stars", "text"
            )
            return stage(self.analyzer.words(texts.filter(inputs.IS_RATED)))

        training = reviews.filter(~is_holdout)
        holdout = reviews.filter(is_holdout)
        return _Corpus(
            *run_concurrently(lambda: tokenize(training), lambda: tokenize(holdout))
        )

    def _fit_and_try(
        self, corpus: _Corpus, version: Version, model_version: int
    ) -> tuple[HoldoutEvaluation, _Scorer | None]:
        """Fit, evaluate and save a model. Return its evaluation and, if promoted, its scorer."""
        live, training = self.live, corpus.training

        def fit_candidate() -> tuple[_Scorer, int, float | None]:
            analyzer_tables = build_analyzer_tables(self.analyzer, BAYES_TERMS)
            tables = BayesTables.fit(training, BAYES_TERMS).save(
                version, **analyzer_tables
            )
            candidate = _Scorer(tables, self._new_shelf())
            return candidate, tables.frequencies.count(), candidate.error_on(corpus)

        (candidate, n_terms, holdout_rmse), live_rmse, n_train, n_holdout = (
            run_concurrently(
                fit_candidate,
                lambda: live and live.error_on(corpus),
                training.count,
                corpus.holdout.count,
            )
        )
        is_better = holdout_rmse is not None and (
            live_rmse is None or holdout_rmse < live_rmse
        )
        promoted = live is None or is_better
        evaluation = HoldoutEvaluation(
            model_version,
            n_train,
            n_terms,
            n_holdout,
            holdout_rmse,
            live_rmse,
            promoted,
        )
        version.write(
            "trial",
            create_single_row_df(self.spark, astuple(evaluation), TRIALS_SCHEMA),
        )
        if not promoted:
            candidate.shelf.clear()
        return evaluation, candidate if promoted else None
