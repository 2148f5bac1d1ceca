"""Data-parallel training of the self-attention recommender.

Histories are split into windows and hash-partitioned into shards of bounded size. In each epoch,
every shard starts from the global model and makes one pass over its windows, and Spark averages the
results (local SGD; McMahan et al., "Communication-Efficient Learning of Deep Networks from
Decentralized Data", 2017). The embedding table stays distributed throughout: each shard is joined
to only the embeddings of its own items.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    transform,
    xxhash64,
)

from shoptrail import schemas
from shoptrail.execution import (
    cogroup_tiles,
    materialize,
    run_concurrently,
    register_pickle_by_value,
)
from shoptrail.functions.lists import chunks
from shoptrail.functions.vectors import vector_sum
from shoptrail.models.arrays import (
    matrix,
    flatten_list_column,
    left_pad_ranges,
    vector_column,
)
from shoptrail.models.encoder import (
    LINEAR_LAYERS,
    LAYER_NORMS,
    Encoder,
    Weights,
    softmax,
)
from shoptrail.models.item_vectors import WIDTH, learn_item_vectors
from shoptrail.models.sequence import MAX_LENGTH, SequenceModel
from shoptrail.sources.parquet import replace_table, table_path

_DAMPING = 1e-3
_MOVING_AVERAGE_STEPS = 100

_LOSS = "loss"
_UPDATES_SCHEMA = "tensor STRING, aid BIGINT, share BIGINT, values ARRAY<FLOAT>"

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Model and training hyperparameters. Training is deterministic given these and the data.

    Training uses at least ``min_shards`` shards, adding more as needed to limit each to about
    ``shard_targets`` targets.
    """

    width: int = WIDTH
    max_length: int = MAX_LENGTH
    layers: int = 2
    epochs: int = 3
    min_shards: int = 8
    shard_targets: int = 200_000
    batch_targets: int = 256
    negatives: int = 256
    encoder_rate: float = 0.003
    embedding_rate: float = 0.05
    seed: int = 0


def initial_weights(settings: TrainingSettings) -> Weights:
    """Initialize small random weights, so the encoder output approximates the last embedding."""
    rng = np.random.default_rng(settings.seed)
    width = settings.width
    layers = [f"layer{i}" for i in range(settings.layers)]
    weights = {"position": rng.normal(0, 0.02, (settings.max_length, width))}
    for name in [
        "final_norm",
        *(f"{layer}.{norm}" for layer in layers for norm in LAYER_NORMS),
    ]:
        weights[f"{name}.gain"], weights[f"{name}.bias"] = np.ones(
            (1, width)
        ), np.zeros((1, width))
    for name in (f"{layer}.{linear}" for layer in layers for linear in LINEAR_LAYERS):
        weights[f"{name}.weight"] = rng.normal(0, 0.05, (width, width))
        weights[f"{name}.bias"] = np.zeros((1, width))
    return weights


def training_windows(histories: DataFrame, max_length: int) -> DataFrame:
    """Split histories into overlapping windows, returning ``session, window_no, aids``.

    Every event except a history's first is a prediction target exactly once.
    """
    windows = posexplode(chunks(col("aids"), max_length, overlap=1)).alias(
        "window_no", "aids"
    )
    return histories.select("session", windows).filter(size("aids") > 1)


def next_item_loss(
    encoder: Encoder,
    embeddings: np.ndarray,
    items: np.ndarray,
    mask: np.ndarray,
    negatives: np.ndarray,
) -> tuple[float, Weights, np.ndarray, np.ndarray]:
    """Compute the next-item sampled softmax loss for padded windows, summed over targets.

    Also returns the encoder gradients, the embedding row indices, and one gradient per index.
    """
    inputs, input_mask = items[:, :-1], mask[:, :-1]
    targets = items[:, 1:][input_mask]
    outputs = encoder.forward(embeddings[inputs], input_mask, last_only=False)
    vectors = outputs[input_mask]
    pos_embeddings = embeddings[targets]
    neg_embeddings = embeddings[negatives]
    logits = np.column_stack(
        [(vectors * pos_embeddings).sum(axis=1), vectors @ neg_embeddings.T]
    )
    accidental_hits = np.flatnonzero(
        targets.astype(np.int32)[:, None] == negatives.astype(np.int32)
    )
    logits[:, 1:][np.divmod(accidental_hits, len(negatives))] = -np.inf
    probs = softmax(logits)
    loss = -np.log(np.maximum(probs[:, 0], 1e-30)).sum()

    d_pos_logits = probs[:, :1] - 1
    d_neg_logits = probs[:, 1:]
    d_outputs = np.zeros_like(outputs)
    d_outputs[input_mask] = (
        d_pos_logits * pos_embeddings + d_neg_logits @ neg_embeddings
    )
    d_inputs, grads = encoder.backward(d_outputs)
    rows = np.concatenate([inputs[input_mask], targets, negatives])
    return (
        float(loss),
        grads,
        rows,
        np.vstack(
            [d_inputs[input_mask], d_pos_logits * vectors, d_neg_logits.T @ vectors]
        ),
    )


class _Optimiser:
    """Updates a model in place: RMSProp for the encoder, row-wise Adagrad for the embeddings.

    The encoder's many small tensors become views of one flat buffer, for a single update per step.
    """

    def __init__(
        self, weights: Weights, embeddings: np.ndarray, settings: TrainingSettings
    ):
        self.weights = weights
        self.embeddings = embeddings
        self.settings = settings
        self.values = self._joined(weights)
        ends = np.cumsum([tensor.size for tensor in weights.values()])
        for name, values in zip(list(weights), np.split(self.values, ends[:-1])):
            weights[name] = values.reshape(weights[name].shape)
        self.mean_squares = np.zeros_like(self.values)
        self.row_squares = np.full((len(embeddings), 1), _DAMPING**2, embeddings.dtype)
        self.steps = 0

    def _joined(self, tensors: Weights) -> np.ndarray:
        return np.concatenate([tensors[name].ravel() for name in self.weights])

    def step(self, grads: Weights, rows: np.ndarray, row_grads: np.ndarray) -> None:
        self.steps += 1
        grad = self._joined(grads)
        mean_squares = self.mean_squares
        mean_squares += (grad * grad - mean_squares) / min(
            self.steps, _MOVING_AVERAGE_STEPS
        )
        self.values -= (
            self.settings.encoder_rate * grad / (np.sqrt(mean_squares) + _DAMPING)
        )

        order = np.argsort(rows)
        rows, starts = np.unique(rows[order], return_index=True)
        grad_sums = np.add.reduceat(row_grads[order], starts)
        self.row_squares[rows] += (grad_sums * grad_sums).mean(axis=1, keepdims=True)
        learning_rates = self.settings.embedding_rate / np.sqrt(self.row_squares[rows])
        self.embeddings[rows] -= learning_rates * grad_sums


def _batch_windows(target_counts: np.ndarray, batch_targets: int) -> list[np.ndarray]:
    """Batch window indices to about ``batch_targets`` targets, by length to minimize padding."""
    by_length = np.argsort(target_counts, kind="stable")
    batch_ids = np.cumsum(target_counts[by_length]) // batch_targets
    return np.split(by_length, np.flatnonzero(np.diff(batch_ids)) + 1)


def _train_shard(
    weights: Weights,
    settings: TrainingSettings,
    epoch: int,
    windows: pa.Table,
    items: pa.Table,
) -> pa.Table:
    """Train on a shard for one epoch. Input is sorted first so task retries are deterministic."""
    rng = np.random.default_rng([settings.seed, epoch, windows["tile"][0].as_py()])
    items = items.sort_by("aid")
    windows = windows.sort_by([("session", "ascending"), ("window_no", "ascending")])
    aids, offsets = flatten_list_column(windows["aids"])
    item_idx = np.searchsorted(items["aid"].to_numpy(), aids)
    target_counts = np.diff(offsets) - 1

    embeddings = matrix(items["embedding"], settings.width).astype(np.float32)
    encoder = Encoder(
        {name: tensor.astype(np.float32) for name, tensor in weights.items()}
    )
    optimiser = _Optimiser(encoder.weights, embeddings, settings)
    total_loss = 0.0
    batches = _batch_windows(target_counts, settings.batch_targets)
    rng.shuffle(batches)
    for batch in batches:
        padded = left_pad_ranges(
            item_idx, offsets[batch], offsets[batch + 1], settings.max_length + 1
        )
        negatives = rng.integers(len(embeddings), size=settings.negatives)
        loss, *gradients = next_item_loss(encoder, embeddings, *padded, negatives)
        optimiser.step(*gradients)
        total_loss += loss

    tensors = {**encoder.weights, _LOSS: np.float32([total_loss / target_counts.sum()])}
    encoder_rows = [
        {
            "tensor": name,
            "aid": None,
            "share": target_counts.sum(),
            "values": tensor.ravel(),
        }
        for name, tensor in tensors.items()
    ]
    item_rows = {
        "aid": items["aid"],
        "share": np.bincount(item_idx),
        "values": vector_column(embeddings),
    }
    updates = [pa.Table.from_pylist(encoder_rows), pa.table(item_rows)]
    return pa.concat_tables(updates, promote_options="default")


def _average_items(updates: DataFrame, width: int) -> DataFrame:
    """Average each item's embedding across shards, weighted by its occurrence count in each."""
    sums = (
        updates.dropna(subset="aid")
        .groupBy("aid")
        .agg(
            vector_sum("values", width, "share").alias("total"),
            F.sum("share").alias("shares"),
        )
    )
    mean = transform("total", lambda value: (value / col("shares")).cast("float"))
    return sums.select("aid", mean.alias("embedding"))


def _average_tensors(updates: DataFrame) -> dict[str, np.ndarray]:
    """Average each encoder tensor and the loss across shards, weighted by target count."""
    means = (
        updates.dropna(subset="tensor")
        .select("tensor", "share", posexplode("values").alias("index", "value"))
        .groupBy("tensor", "index")
        .agg((F.sum(col("value") * col("share")) / F.sum("share")).alias("mean"))
        .toArrow()
        .sort_by("index")
    )
    names = means["tensor"].to_numpy()
    values = means["mean"].to_numpy()
    return {name: values[names == name] for name in set(names)}


def train_sequence_model(
    histories: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> tuple[SequenceModel, list[float]]:
    """Train on full histories and return the model and the mean loss per epoch.

    Embeddings are initialized from co-visitation vectors. This gives all shards a shared embedding
    space for averaging, and saves the many epochs that rare items would otherwise need to converge.
    """
    spark = histories.sparkSession
    windows = materialize(
        training_windows(histories, settings.max_length), "training-windows"
    )
    n_targets = windows.agg(F.sum(size("aids") - 1)).first()[0] or 0
    items = learn_item_vectors(
        windows, settings.width, min_events=1, steps=2, seed=settings.seed
    )
    items = items.select("aid", col("embedding").cast("array<float>"))
    weights, losses = initial_weights(settings), []
    if n_targets == 0:
        return SequenceModel(items, weights), losses

    n_shards = max(settings.min_shards, math.ceil(n_targets / settings.shard_targets))
    shard_id = pmod(xxhash64("session", "window_no"), lit(n_shards))
    windows = windows.withColumn("tile", shard_id.cast("int"))
    shard_items = windows.select("tile", explode("aids").alias("aid")).distinct()
    shard_items = materialize(shard_items, "shard-items")
    for epoch in range(settings.epochs):
        train_fn = partial(_train_shard, weights, settings, epoch)
        updates = cogroup_tiles(
            windows, shard_items.join(items, "aid"), train_fn, _UPDATES_SCHEMA
        )
        updates = materialize(updates, "shard-models")
        items, means = run_concurrently(
            spark,
            partial(
                materialize, _average_items(updates, settings.width), "item-embeddings"
            ),
            partial(_average_tensors, updates),
        )
        losses.append(float(means[_LOSS][0]))
        weights = {
            name: means[name].reshape(tensor.shape) for name, tensor in weights.items()
        }
    return SequenceModel(items, weights), losses


def save_model(
    spark: SparkSession, model: SequenceModel, model_dir: str
) -> SequenceModel:
    """Write the two tables that :meth:`SequenceModel.load` reads and return the reloaded model."""
    tensor_rows = [
        {
            "tensor": name,
            "n_rows": len(tensor),
            "n_cols": tensor.shape[1],
            "weights": tensor.ravel(),
        }
        for name, tensor in model.weights.items()
    ]
    weights_df = spark.createDataFrame(
        pa.Table.from_pylist(tensor_rows), schemas.ENCODER_WEIGHTS_SCHEMA
    )
    replace_table(weights_df.coalesce(1), table_path(model_dir, "encoder_weights"))
    replace_table(model.items, table_path(model_dir, "item_vectors"))
    return SequenceModel.load(spark, model_dir)
