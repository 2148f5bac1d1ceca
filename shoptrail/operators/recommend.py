"""Generate batch recommendations from session histories.

Recommenders take histories with columns ``session, aids``, ordered oldest item first. Those that
return lists produce one row per history, with ``session, session_length`` and a list per objective.
Lists are never null or padded with placeholder IDs, so they can be short or empty.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bitwise_not,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    flatten,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.execution import materialize, get_parallelism
from shoptrail.functions import wide
from shoptrail.functions.lists import id_list, or_empty
from shoptrail.models.sequence import SequenceModel
from shoptrail.operators.covisitation import EDGE_COLUMNS, Matrices, with_exact_weights
from shoptrail.operators.ordering import union_all
from shoptrail.operators.votes import get_top_unseen_items, build_neighbour_lists
from shoptrail.schemas import CARTS, CLICKS, EVENT_TYPES, ORDERS, PREDICTED_LISTS

LIST_SIZE = 20
BUY2BUY_FACTOR = 2

# Size of the popular item pool for cold-start backfill, as a multiple of the list size.
POPULAR_POOL_FACTOR = 2

# History length thresholds for hybrid model routing, and the model names written to the logs.
COVISITATION_FROM = 3
SEQUENCE_FROM = 10
COLD_START_MODEL = "cold_start"
COVISITATION_MODEL = "covisitation"
SEQUENCE_MODEL = "sasrec_deep_learning"

# Start offset of each objective's list within the sequence model's ranking.
SEQUENCE_OFFSETS = {CLICKS: 0, CARTS: 2, ORDERS: 5}

# A session's candidates get one salt bucket per this many history events.
EVENTS_PER_PART = 500

PopularLists = Mapping[str, Sequence[int]]

_BUYS = "buys"


def _with_session_length(histories: DataFrame) -> DataFrame:
    return histories.select(
        "session", size("aids").cast("long").alias("session_length"), "aids"
    )


def _click_edges(clicks: DataFrame) -> DataFrame:
    weight_cols = wide.alias_parts(CLICKS, col("exact.high"), col("exact.low"))
    return with_exact_weights(clicks).select("aid1", "aid2", *weight_cols)


def _buy_edges(carts_orders: DataFrame, buy2buy: DataFrame) -> DataFrame:
    scaled_buy2buy = buy2buy.withColumn("weight", col("weight") * BUY2BUY_FACTOR)
    weight_cols = wide.alias_parts(_BUYS, *wide.split(col("weight").cast("long")))
    return carts_orders.unionByName(scaled_buy2buy).select("aid1", "aid2", *weight_cols)


def _merge_edges(*edge_tables: DataFrame) -> DataFrame:
    """Union the edge tables and sum the weights per edge.

    The matrices share many edges, so this nearly halves the number of vote rows.
    """
    edges = union_all(edge_tables)
    return edges.groupBy("aid1", "aid2").agg(
        *(F.sum(name).alias(name) for name in _get_weight_columns(edges))
    )


def _get_weight_columns(edges: DataFrame) -> list[str]:
    return [name for name in edges.columns if name not in ("aid1", "aid2")]


def _build_all_edges(spark: SparkSession, matrices: Matrices) -> DataFrame:
    empty_edges = (
        spark.range(0)
        .select(*(col("id").alias(name) for name in EDGE_COLUMNS))
        .limit(0)
    )
    clicks, *buy_matrices = (
        empty_edges if edges is None else edges for edges in vars(matrices).values()
    )
    return _merge_edges(_click_edges(clicks), _buy_edges(*buy_matrices))


def _generate_votes(histories: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each distinct history item's weighted vote for each of its neighbours.

    Rows contain ``session, part, aid`` and the weights. History items are also included, with
    ``times`` set, so the same aggregation can exclude them without an anti join on all candidates.
    """
    seen_items = (
        histories.select(
            "session", "aids", ceil(size("aids") / EVENTS_PER_PART).alias("parts")
        )
        .select("session", "parts", explode_outer("aids").alias("aid"))
        .filter(col("aid").isNotNull())
        .repartition(get_parallelism(histories.sparkSession), "session", "aid")
        .groupBy("session", "parts", "aid")
        .agg(count("*").alias("times"))
    )
    votes = seen_items.join(edges, col("aid") == col("aid1")).select(
        "session",
        "parts",
        col("aid2").alias("aid"),
        *(
            (col(name) * col("times")).alias(name)
            for name in _get_weight_columns(edges)
        ),
    )
    return union_all([votes, seen_items]).withColumn(
        "part", pmod(xxhash64("aid"), "parts")
    )


def _get_top_candidates(
    histories: DataFrame, edges: DataFrame, rankings: Sequence[str], k: int
) -> DataFrame:
    """Return each session's top ``k`` unseen items and their scores, as one array per ranking.

    Candidates are salted into buckets based on history length to mitigate skew. A typical session
    has one bucket, aggregated and ranked after a single shuffle. A very long session is spread
    across several, and only the top ``k`` of each bucket are merged.
    """

    def take_top_k(candidates: Column) -> Column:
        return F.slice(sort_array(candidates, asc=False), 1, k)

    def build_candidate(ranking: str) -> Column:
        high, low = wide.total(*wide.columns(ranking))
        lower_id_first = bitwise_not("aid")
        candidate = struct(*wide.alias_parts("score", high, low), lower_id_first, "aid")
        return when(low.isNotNull(), candidate)

    return (
        _generate_votes(histories, edges)
        .repartition(get_parallelism(histories.sparkSession), "session", "part")
        .groupBy("session", "part", "aid")
        .agg(
            count("times").alias("seen"),
            *(build_candidate(name).alias(name) for name in rankings),
        )
        .filter(col("seen") == 0)
        .groupBy("session", "part")
        .agg(*(take_top_k(collect_list(name)).alias(name) for name in rankings))
        .groupBy("session")
        .agg(
            *(take_top_k(flatten(collect_list(name))).alias(name) for name in rankings)
        )
    )


def _explode_ranking(
    top_candidates: DataFrame, ranking: str, score: Column
) -> DataFrame:
    return (
        top_candidates.select("session", posexplode(ranking).alias("index", "entry"))
        .select("session", (col("index") + 1).alias("rank"), "entry.*")
        .select("session", "rank", "aid", score.alias("score"))
    )


def recommend_clicks(
    histories: DataFrame, clicks: DataFrame, k: int = LIST_SIZE
) -> DataFrame:
    """Return the top ``k`` unseen items by click matrix weight as ``session, rank, aid, score``."""
    divisor = with_exact_weights(clicks).agg(F.max("exact.divisor")).scalar()
    top_candidates = _get_top_candidates(histories, _click_edges(clicks), [CLICKS], k)
    return _explode_ranking(
        top_candidates, CLICKS, wide.to_double(*wide.columns("score")) / divisor
    )


def recommend_buys(
    histories: DataFrame,
    carts_orders: DataFrame,
    buy2buy: DataFrame,
    k: int = LIST_SIZE,
) -> DataFrame:
    """Return the top ``k`` unseen items by buy matrix weights as ``session, rank, aid, score``."""
    top_candidates = _get_top_candidates(
        histories, _merge_edges(_buy_edges(carts_orders, buy2buy)), [_BUYS], k
    )
    return _explode_ranking(top_candidates, _BUYS, wide.to_long(*wide.columns("score")))


def _with_prediction_lists(
    histories: DataFrame, top_candidates: DataFrame
) -> DataFrame:
    """Join the top click and buy candidates to the histories as the three prediction lists."""
    list_cols = (or_empty(name) for name in (CLICKS, _BUYS, _BUYS))
    return (
        _with_session_length(histories)
        .join(top_candidates, "session", "left")
        .withColumns(dict(zip(PREDICTED_LISTS, list_cols)))
        .drop(CLICKS, _BUYS)
    )


def _with_covisitation_lists(
    histories: DataFrame, edges: DataFrame, k: int
) -> DataFrame:
    """Add co-visitation lists, computing click and buy rankings in one join and aggregation."""
    top_candidates = _get_top_candidates(histories, edges, [CLICKS, _BUYS], k)
    aid_cols = {name: col(name)["aid"] for name in (CLICKS, _BUYS)}
    return _with_prediction_lists(histories, top_candidates.withColumns(aid_cols))


def _backfill_with_popular(popular: PopularLists, k: int) -> dict[str, Column]:
    """Build columns that backfill each list with popular items not in the list or the history."""
    list_cols = {}
    for objective, name in zip(EVENT_TYPES, PREDICTED_LISTS):
        pool = id_list(popular[objective][: POPULAR_POOL_FACTOR * k])
        backfilled = F.slice(
            concat(name, array_except(pool, concat(name, "aids"))), 1, k
        )
        list_cols[name] = when(size(name) < k, backfilled).otherwise(col(name))
    return list_cols


def recommend_covisitation(
    histories: DataFrame, matrices: Matrices, k: int = LIST_SIZE
) -> DataFrame:
    """Recommend from the co-visitation matrices only. Carts and orders share one ranking."""
    edges = _build_all_edges(histories.sparkSession, matrices)
    return _with_covisitation_lists(histories, edges, k).drop("aids")


def recommend_popular(
    histories: DataFrame, popular: PopularLists, k: int = LIST_SIZE
) -> DataFrame:
    """Recommend the ``k`` most popular items to every session, regardless of its history."""
    list_cols = (id_list(popular[objective][:k]) for objective in EVENT_TYPES)
    return (
        _with_session_length(histories)
        .drop("aids")
        .withColumns(dict(zip(PREDICTED_LISTS, list_cols)))
    )


def recommend_cold_start(
    histories: DataFrame, matrices: Matrices, popular: PopularLists, k: int = LIST_SIZE
) -> DataFrame:
    """Recommend from the co-visitation matrices and backfill with popular items."""
    recommendations = _with_covisitation_lists(
        histories, _build_all_edges(histories.sparkSession, matrices), k
    )
    return recommendations.withColumns(_backfill_with_popular(popular, k)).drop("aids")


def sequence_pool_size(k: int) -> int:
    """Return the number of ranked items needed to build all three sequence model lists."""
    return k + max(SEQUENCE_OFFSETS.values())


def slice_by_objective(ranked: DataFrame, k: int = LIST_SIZE) -> DataFrame:
    """Replace the sequence model's ``ranked`` column with an offset slice per objective."""
    slices = (
        F.slice("ranked", SEQUENCE_OFFSETS[objective] + 1, k)
        for objective in EVENT_TYPES
    )
    return ranked.withColumns(dict(zip(PREDICTED_LISTS, slices))).drop("ranked")


def recommend_sequence(
    histories: DataFrame, model: SequenceModel, k: int = LIST_SIZE
) -> DataFrame:
    """Recommend with the sequence model. Histories with no in-vocabulary items get empty lists."""
    return slice_by_objective(
        model.rank(_with_session_length(histories), sequence_pool_size(k)), k
    )


def select_model(session_length: Column) -> Column:
    """Return the name of the model the hybrid recommender uses for the given session length."""
    return (
        when(session_length < COVISITATION_FROM, COLD_START_MODEL)
        .when(session_length < SEQUENCE_FROM, COVISITATION_MODEL)
        .otherwise(SEQUENCE_MODEL)
    )


@dataclass(frozen=True)
class HybridRecommender:
    """Routes each session to the cold-start, co-visitation or sequence model by history length."""

    matrices: Matrices
    popular: PopularLists
    model: SequenceModel
    k: int = LIST_SIZE

    @cached_property
    def _edges(self) -> DataFrame:
        edges = _build_all_edges(self.model.items.sparkSession, self.matrices)
        return materialize(build_neighbour_lists(edges), "edges")

    def detached(self) -> "HybridRecommender":
        """Return a copy backed by table snapshots, so a running stream survives table rebuilds."""
        snapshot = replace(self, model=self.model.detached())
        vars(snapshot)["_edges"] = self._edges
        return snapshot

    def recommend(self, histories: DataFrame) -> DataFrame:
        """Return the recommendation lists and ``model_used`` for each history."""
        histories = materialize(histories.select("session", "aids"), "histories")
        is_long = size("aids") >= SEQUENCE_FROM
        short_session_recs = self.recommend_short(histories.filter(~is_long))
        long_session_recs = recommend_sequence(
            histories.filter(is_long), self.model, self.k
        )
        model_used = select_model(col("session_length")).alias("model_used")
        recommendations = short_session_recs.unionByName(long_session_recs)
        return recommendations.select(
            "session", "session_length", model_used, *PREDICTED_LISTS
        )

    def recommend_short(self, histories: DataFrame) -> DataFrame:
        """Return recommendation lists for histories too short for the sequence model.

        Only cold-start sessions are backfilled with popular items. If no matrix is available, all
        sessions are treated as cold starts.
        """
        is_cold_start = (col("session_length") < COVISITATION_FROM) | (
            not self.matrices.present()
        )
        list_cols = {
            name: when(is_cold_start, backfilled).otherwise(col(name))
            for name, backfilled in _backfill_with_popular(self.popular, self.k).items()
        }
        top_candidates = get_top_unseen_items(
            histories, self._edges, [CLICKS, _BUYS], self.k
        )
        return (
            _with_prediction_lists(histories, top_candidates)
            .withColumns(list_cols)
            .drop("aids")
        )


def ab_route(
    histories: DataFrame,
    matrices: Matrices,
    model: SequenceModel,
    experiment: str = "covisitation-or-sequence",
    k: int = LIST_SIZE,
) -> DataFrame:
    """Split non-empty histories 50/50 between the two models, recording the assignment in ``arm``.

    Assignment hashes the experiment name and session ID, so a session always gets the same arm.
    """
    histories = histories.filter(size("aids") > 0)
    is_sequence_arm = xxhash64(lit(experiment), "session") < 0
    arms = {
        "covisitation": recommend_covisitation(
            histories.filter(~is_sequence_arm), matrices, k
        ),
        "sequence": recommend_sequence(histories.filter(is_sequence_arm), model, k),
    }
    recommendations = union_all(
        [df.withColumn("arm", lit(arm)) for arm, df in arms.items()]
    )
    return recommendations.select("session", "session_length", "arm", *PREDICTED_LISTS)
