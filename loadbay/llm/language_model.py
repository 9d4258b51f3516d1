"""Document scoring with a hashed maximum-entropy language model (based on Mikolov et al., 2011).

The softmax is factored by word class. A token's probability is P(class | context) * P(subclass | class, context)
times its add-one smoothed share of the subclass. The most frequent words each get their own subclass, less
frequent words are binned by frequency, and the rarest and out-of-vocabulary words share the last subclass.
Each level is a log-linear model over hashed n-gram and skip-gram features on top of a unigram prior, so an
untrained model is exactly the add-one unigram model and probabilities always sum to one.

Training runs a single epoch split into a few steps. In each step, every task runs minibatch gradient descent on
its partition, and Spark averages the updates weighted by example count (McDonald et al., 2010). The weights and
the most frequent words are both bounded in size and are broadcast. Counts for all other words stay in a
DataFrame that is joined at scoring time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError
from loadbay.llm.batches import (
    bounded_batches,
    iter_slice_bounds,
    iter_slices,
    iter_slices_across_arrays,
)
from loadbay.llm.corpus import text_or_empty
from loadbay.operators.joins import lookup
from loadbay.sources.scratch import materialize, materialize_with_metrics

# The empty string marks the end of a text because it cannot collide with a real word.
EOS_TOKEN = ""
BRANCHING_FACTOR = 16
MIN_HASH_BITS, MAX_HASH_BITS = 8, 32

_SLICE_BYTES = 4 << 20
_MAX_BUFFERED_COUNTS = 500_000
_UPDATE_BLOCK_ROWS = 2048
_ROWS_PER_TOKEN = 4
_TASK_TOKENS_PER_ROW = 64
_ROW_BYTES = 4 * BRANCHING_FACTOR + 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_LOGIT = 30.0
_UPDATE_DTYPE = np.dtype(
    [
        ("place", np.uint16),
        ("examples", np.float32),
        ("change", np.float16, BRANCHING_FACTOR),
    ]
)
_UPDATE_SCHEMA = "block long, updates binary"


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    ``features`` lists the backward offsets of each feature's context words: by default a bigram, a trigram and two
    skip-grams. Each feature has ``2 ** hash_bits`` weight rows at each of the class ``levels``, and each level has
    ``BRANCHING_FACTOR`` outputs. A row's learning rate is ``rate / (patience + examples seen)``.

    Unless ``hash_bits`` is set, the weight tables scale with the corpus, up to ``max_table_bytes`` in total.
    Each task holds one copy of them, plus the trained rows in half precision.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    levels: int = 3
    hash_bits: int | None = None
    frequent_words: int = 1 << 18
    steps: int = 2
    minibatch: int = 2048
    rate: float = 6.0
    patience: float = 60.0
    max_table_bytes: int = 128 << 20

    @property
    def rows(self) -> int:
        """The total number of weight rows, each holding ``BRANCHING_FACTOR`` weights."""
        return self.levels * len(self.features) << self.hash_bits

    def sized_for(self, n_tokens: int) -> "ModelSettings":
        """Return settings with ``hash_bits`` resolved: several rows per token, as each may add a new context."""
        if self.hash_bits is not None:
            return self
        max_rows = self.max_table_bytes // (
            self.levels * len(self.features) * _ROW_BYTES
        )
        target_bits = max((_ROWS_PER_TOKEN * n_tokens).bit_length(), MIN_HASH_BITS)
        return replace(
            self, hash_bits=min(target_bits, max_rows.bit_length() - 1, MAX_HASH_BITS)
        )


@dataclass(frozen=True)
class Network:
    """The model state held by each task. Token id ``len(words)`` represents every word not in ``words``."""

    settings: ModelSettings
    words: pa.Array
    counts: np.ndarray
    subclasses: np.ndarray
    masses: np.ndarray
    weights: np.ndarray | None = None
    seen: np.ndarray | None = None

    def number(self, tokens: pa.Array) -> np.ndarray:
        """Map each token to its vocabulary id."""
        token_ids = (
            pc.index_in(tokens, self.words).fill_null(len(self.words)).to_numpy()
        )
        # Arrow's pool would otherwise retain the memory used for tokenization and lookup, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        return token_ids

    def examples(self, token_ids: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield (token slice, weight row indices, unigram priors, targets) for each level and minibatch.

        Levels share no weights, so processing them sequentially gives the same result with better cache locality.
        """
        settings = self.settings
        starts = np.cumsum(lengths) - lengths
        minibatches = list(
            pairwise([*range(0, len(token_ids), settings.minibatch), len(token_ids)])
        )
        contexts = [
            self._contexts(token_ids, starts, np.arange(*bounds))
            for bounds in minibatches
        ]
        table_offsets = np.arange(0, settings.rows, 1 << settings.hash_bits).reshape(
            settings.levels, -1, 1
        )
        for level in range(settings.levels):
            priors = (
                self.masses.reshape(BRANCHING_FACTOR**level, BRANCHING_FACTOR, -1)
                .sum(axis=2)
                .astype(np.float32)
            )
            nodes = (
                self.subclasses // BRANCHING_FACTOR ** (settings.levels - 1 - level)
            ).astype(np.uint32)[token_ids]
            for token_slice, context in zip(
                starmap(slice, minibatches), contexts, strict=True
            ):
                parents, targets = np.divmod(nodes[token_slice], BRANCHING_FACTOR)
                buckets = (
                    context + parents
                ) * _HASH_MULTIPLIER >> 32 - settings.hash_bits
                yield token_slice, table_offsets[level] + buckets, priors.take(
                    parents, axis=0
                ), targets

    def _contexts(
        self, token_ids: np.ndarray, starts: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Hash each feature's context words for the tokens at ``indices``. Contexts never cross document boundaries."""
        doc_positions = (
            indices - starts[np.searchsorted(starts, indices, side="right") - 1]
        )
        contexts = np.zeros((len(self.settings.features), len(indices)), np.uint32)
        for context, distances in zip(contexts, self.settings.features, strict=True):
            for distance in distances:
                context_ids = token_ids.take(indices - distance, mode="clip")
                context += np.where(
                    doc_positions < distance, 1, context_ids + 2
                ).astype(np.uint32)
                context *= _HASH_MULTIPLIER
        return contexts

    def probabilities(self, rows: np.ndarray, priors: np.ndarray) -> np.ndarray:
        """Compute each example's softmax. Features are accumulated in place, one at a time, for cache locality."""
        scores = self.weights.take(rows[0], axis=0)
        for feature_rows in rows[1:]:
            scores += self.weights.take(feature_rows, axis=0)
        np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
        scores *= priors
        scores /= np.einsum("ij->i", scores)[:, None]
        return scores

    def descend(
        self, rows: np.ndarray, priors: np.ndarray, targets: np.ndarray
    ) -> None:
        """Apply one sparse gradient step on the log-likelihood of a minibatch."""
        gradients = self.probabilities(rows, priors)
        gradients[np.arange(len(targets)), targets] -= 1
        # View the weights as complex numbers so that each scatter operation updates two at once.
        weight_pairs = self.weights.view(np.complex64).ravel()
        columns = np.tile(np.arange(BRANCHING_FACTOR // 2), len(targets))
        for feature_rows in rows:
            np.add.at(self.seen, feature_rows, 1.0)
            rates = (
                self.settings.rate / (self.settings.patience + self.seen[feature_rows])
            ).astype(np.float32)
            pair_indices = np.repeat(
                feature_rows * (BRANCHING_FACTOR // 2), BRANCHING_FACTOR // 2
            )
            pair_indices += columns
            np.subtract.at(
                weight_pairs,
                pair_indices,
                np.einsum("i,ij->ij", rates, gradients).view(np.complex64).ravel(),
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the ``count`` of every training ``token``, their totals, and the network.

    The network is stored as a skeleton without weight tables (``outline``) plus the summed updates per block of rows
    (``trained``). Outside tasks, only the updated rows use memory, in the same half precision as their updates.
    """

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    outline: Network
    trained: dict[int, bytes] = field(repr=False)

    @cached_property
    def network(self) -> Network:
        """The network with its dense weight tables."""
        return _materialize_network(self.outline, self.trained)


def _serialize_updates(
    row_offsets: np.ndarray, example_counts: np.ndarray, deltas: np.ndarray
) -> bytes:
    updates = np.empty(len(row_offsets), _UPDATE_DTYPE)
    updates["place"], updates["examples"], updates["change"] = (
        row_offsets,
        example_counts,
        deltas,
    )
    return updates.tobytes()


def _deserialize_updates(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's dense weight deltas and example counts, with zeros for rows that have no update."""
    updates = np.frombuffer(payload, _UPDATE_DTYPE)
    deltas = np.zeros((_UPDATE_BLOCK_ROWS, BRANCHING_FACTOR), np.float32)
    example_counts = np.zeros(_UPDATE_BLOCK_ROWS)
    deltas[updates["place"]], example_counts[updates["place"]] = (
        updates["change"],
        updates["examples"],
    )
    return deltas, example_counts


def _materialize_network(
    skeleton: Network, trained_blocks: dict[int, bytes]
) -> Network:
    weights = np.zeros((skeleton.settings.rows, BRANCHING_FACTOR), np.float32)
    example_counts = np.zeros(skeleton.settings.rows)
    for block, payload in trained_blocks.items():
        updates = np.frombuffer(payload, _UPDATE_DTYPE)
        rows = block * _UPDATE_BLOCK_ROWS + updates["place"].astype(np.int64)
        weights[rows], example_counts[rows] = updates["change"], updates["examples"]
    return replace(skeleton, weights=weights, seen=example_counts)


def _broadcast_network(spark: SparkSession, model: LanguageModel) -> Broadcast:
    """Broadcast the network skeleton and the trained blocks. The blocks are serialized without an extra copy."""
    return spark.sparkContext.broadcast(
        (cloudpickle.dumps(model.outline), model.trained)
    )


def _copy_broadcast_network(shared: Broadcast) -> Network:
    """Build a dense, task-local copy of a broadcast network."""
    pickled_skeleton, trained_blocks = shared.value
    return _materialize_network(cloudpickle.loads(pickled_skeleton), trained_blocks)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and each text's token count. Appending a space makes the split emit ``EOS_TOKEN``."""
    normalized = pc.ascii_rtrim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(normalized, EOS_TOKEN, " ")
        )
    )
    return token_lists.flatten(), pc.list_value_length(token_lists).to_numpy().astype(
        np.int64
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts, pre-aggregated within the task in a bounded buffer."""
    buffer = empty_table = pa.table(
        {"token": pa.array([], pa.string()), "count": pa.array([], pa.int64())}
    )
    for texts in (
        texts
        for batch in batches
        for texts in iter_slices(batch.column(0), _SLICE_BYTES)
    ):
        slice_counts = pa.table(
            _tokenize(texts)[0].value_counts().flatten(), schema=buffer.schema
        )
        merged = (
            pa.concat_tables([buffer, slice_counts])
            .group_by("token", use_threads=False)
            .aggregate([("count", "sum")])
        )
        buffer = pa.table({"token": merged["token"], "count": merged["count_sum"]})
        if len(buffer) > _MAX_BUFFERED_COUNTS:
            yield from buffer.to_batches()
            buffer = empty_table
    yield from buffer.to_batches()


def _get_top_tokens(counts_df: DataFrame, top_k: int) -> pa.Table:
    """Return the ``top_k`` most frequent tokens. A histogram prunes the long tail first, so no task collects it."""
    log2_bucket = F.floor(F.log2("count"))
    min_bucket = running_total = 0
    for min_bucket, bucket_size in sorted(
        counts_df.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + bucket_size) >= top_k:
            break
    return (
        counts_df.filter(log2_bucket >= min_bucket)
        .orderBy(F.desc("count"), "token")
        .limit(top_k)
        .toArrow()
    )


def _build_network_skeleton(
    top_tokens: pa.Table, total_mass: int, settings: ModelSettings
) -> Network:
    """Assign three quarters of the subclasses to single words and the rest to frequency bins of equal mass."""
    counts = top_tokens["count"].to_numpy()
    last_subclass = BRANCHING_FACTOR**settings.levels - 1
    n_singletons = min(3 * (last_subclass + 1) // 4, len(counts))
    tail_masses = counts[n_singletons:] + 1.0
    bins = n_singletons + (
        (np.cumsum(tail_masses) - tail_masses)
        / max(tail_masses.sum(), 1)
        * (last_subclass - n_singletons)
    ).astype(np.int64)
    subclasses = np.concatenate([np.arange(n_singletons), bins, [last_subclass]])
    masses = np.bincount(
        subclasses, np.append(counts + 1, total_mass - (counts + 1).sum())
    )
    words = top_tokens["token"].combine_chunks().cast(pa.string())
    return Network(settings, words, np.append(counts, 0), subclasses, masses)


def _build_update_batch(
    block: int, row_offsets: np.ndarray, example_counts: np.ndarray, deltas: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": [block],
            "updates": [_serialize_updates(row_offsets, example_counts, deltas)],
        }
    )


def _train_partition(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Run gradient descent on one partition, starting from the broadcast weights, and yield sparse updates by block."""
    network = _copy_broadcast_network(shared)
    for texts in iter_slices_across_arrays(
        (batch.column(0) for batch in batches), _SLICE_BYTES
    ):
        tokens, lengths = _tokenize(texts)
        for _, rows, priors, targets in network.examples(
            network.number(tokens), lengths
        ):
            network.descend(rows, priors, targets)
    _, trained_blocks = shared.value
    for block, start in enumerate(range(0, len(network.seen), _UPDATE_BLOCK_ROWS)):
        weights, example_counts = (
            table[start : start + _UPDATE_BLOCK_ROWS]
            for table in (network.weights, network.seen)
        )
        prev_weights, prev_counts = _deserialize_updates(trained_blocks.get(block, b""))
        if (count_deltas := example_counts - prev_counts[: len(example_counts)]).any():
            row_offsets = np.flatnonzero(count_deltas)
            yield _build_update_batch(
                block,
                row_offsets,
                count_deltas[row_offsets],
                weights[row_offsets] - prev_weights[row_offsets],
            )


def _average_block_updates(
    block: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Average one block's updates across tasks, weighting each row's updates by example count."""
    count_sums, squared_count_sums = np.zeros((2, _UPDATE_BLOCK_ROWS))
    weighted_deltas = np.zeros((_UPDATE_BLOCK_ROWS, BRANCHING_FACTOR))
    for payload in (payload for batch in batches for payload in batch["updates"]):
        update = np.frombuffer(payload.as_buffer(), _UPDATE_DTYPE)
        row_offsets = update["place"]
        example_counts = update["examples"].astype(np.float64)
        count_sums[row_offsets] += example_counts
        squared_count_sums[row_offsets] += example_counts * example_counts
        weighted_deltas[row_offsets] += example_counts[:, None] * update["change"]
    row_offsets = np.flatnonzero(count_sums)
    totals = count_sums[row_offsets]
    yield _build_update_batch(
        block[0].as_py(),
        row_offsets,
        squared_count_sums[row_offsets] / totals,
        weighted_deltas[row_offsets] / totals[:, None],
    )


def _train_step(texts_df: DataFrame, model: LanguageModel) -> None:
    network_broadcast = _broadcast_network(texts_df.sparkSession, model)
    updates_df = texts_df.mapInArrow(
        partial(_train_partition, shared=network_broadcast), _UPDATE_SCHEMA
    )
    with bounded_batches(texts_df.sparkSession, _SLICE_BYTES):
        for block, mean_update in (
            updates_df.groupBy("block")
            .applyInArrow(_average_block_updates, _UPDATE_SCHEMA)
            .toLocalIterator()
        ):
            weights, example_counts = map(
                np.add,
                _deserialize_updates(model.trained.get(block, b"")),
                _deserialize_updates(mean_update),
            )
            row_offsets = np.flatnonzero(example_counts)
            model.trained[block] = _serialize_updates(
                row_offsets, example_counts[row_offsets], weights[row_offsets]
            )
    network_broadcast.destroy()


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a language model on every row of ``docs``, including duplicates.

    Texts are split on ASCII whitespace, with A-Z lowercased and ``EOS_TOKEN`` appended; a null or empty text yields
    only that token. A model trained on no documents has an empty vocabulary and gives every text probability one.
    """
    sizes = [
        settings.levels,
        settings.frequent_words,
        settings.minibatch,
        *map(min, settings.features),
    ]
    if (
        not settings.features
        or min(sizes) < 1
        or not MIN_HASH_BITS <= settings.sized_for(0).hash_bits <= MAX_HASH_BITS
    ):
        raise InvalidArgumentError(
            "a model needs features, positive sizes and distances, and room for 8 to 32 hash bits"
        )
    texts_df = docs.select(text_or_empty().alias("text"))
    token_counts = texts_df.mapInArrow(
        _count_tokens, "token string, count long"
    ).groupBy("token")
    metric_exprs = {
        "tokens": F.coalesce(F.sum("count"), F.lit(0)),
        "distinct": F.count("*"),
    }
    with bounded_batches(docs.sparkSession, _SLICE_BYTES):
        token_counts, metrics = materialize_with_metrics(
            token_counts.agg(F.sum("count").alias("count")), **metric_exprs
        )
    top_tokens = _get_top_tokens(token_counts, settings.frequent_words)
    skeleton = _build_network_skeleton(
        top_tokens,
        metrics["tokens"] + metrics["distinct"] + 1,
        settings.sized_for(metrics["tokens"]),
    )
    model = LanguageModel(
        token_counts, metrics["tokens"], metrics["distinct"], skeleton, {}
    )
    for step in range(settings.steps):
        # A task's updates can be as large as the weight tables, so give it enough text to amortize that cost.
        n_partitions = 1 + metrics["tokens"] // (
            settings.steps * _TASK_TOKENS_PER_ROW << skeleton.settings.hash_bits
        )
        _train_step(
            texts_df.filter(
                F.pmod(F.xxhash64("text"), F.lit(settings.steps)) == step
            ).coalesce(n_partitions),
            model,
        )
    return model


_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, log_classes double, rare array<string>"


def _score_slice(
    doc_ids: pa.Array, texts: pa.Array, network: Network
) -> pa.RecordBatch:
    """Compute each text's partial scores and list its ``rare`` tokens, whose counts are not in the network."""
    tokens, lengths = _tokenize(texts)
    token_ids = network.number(tokens)
    starts = np.cumsum(lengths) - lengths
    log_classes = -np.log10(network.masses[network.subclasses[token_ids]])
    for token_slice, rows, priors, targets in network.examples(token_ids, lengths):
        log_classes[token_slice] += np.log10(
            network.probabilities(rows, priors)[np.arange(len(targets)), targets]
        )
    is_rare = token_ids == len(network.words)
    n_rare = np.add.reduceat(is_rare.astype(np.int64), starts)
    rare_tokens = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(n_rare)).astype(np.int32), tokens.filter(is_rare)
    )
    log_sums = [
        np.add.reduceat(terms, starts)
        for terms in (np.log10(network.counts[token_ids] + 1.0), log_classes)
    ]
    column_names = [
        column_ddl.split()[0] for column_ddl in _PARTIAL_SCORES_SCHEMA.split(", ")
    ]
    return pa.record_batch(
        [doc_ids, lengths, lengths - n_rare, *log_sums, rare_tokens], names=column_names
    )


def _score_partition(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    network = _copy_broadcast_network(shared)
    for batch in batches:
        for start, stop in iter_slice_bounds(batch["text"], _SLICE_BYTES):
            yield _score_slice(
                batch["doc_id"][start:stop], batch["text"][start:stop], network
            )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` per document.

    Both scores are log10 probabilities of the whole text, under the add-one unigram and maximum-entropy models
    respectively. All unknown words map to the same token. A null or empty text is scored as just ``EOS_TOKEN``.
    """
    network_broadcast = _broadcast_network(docs.sparkSession, model)
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    scores_df = texts_df.mapInArrow(
        partial(_score_partition, shared=network_broadcast), _PARTIAL_SCORES_SCHEMA
    )
    with bounded_batches(docs.sparkSession, _SLICE_BYTES):
        scores_df = materialize(
            scores_df.withColumn("row_no", F.monotonically_increasing_id())
        )

    rare_df = lookup(
        scores_df.select("row_no", F.explode("rare").alias("token")),
        model.counts,
        ["token"],
        "inner",
    )
    rare_df = rare_df.groupBy("row_no").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("count") + 1)).alias("log_rare_counts"),
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare_counts", F.lit(0.0))
    log_mass = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return scores_df.join(rare_df, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_mass).alias("base_score"),
        (log_counts + F.col("log_classes")).alias("score"),
    )
