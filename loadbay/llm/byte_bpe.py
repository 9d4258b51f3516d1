"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark partition.

Texts are pre-tokenized into words by the vocabulary's pattern. Each word is stored as one row per token position.
A recursive query joins those rows to the merge table and merges each word's leftmost lowest-rank pair until no
mergeable pair remains. Each task keeps a bounded cache of encoded words. Decoding joins ids to the
vocabulary and concatenates their bytes with an ordered aggregation.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column, the layout that training
code memory-maps. No shuffle is needed, and DuckDB runs in memory, in the task's own process.
"""

import base64
import functools
import os
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError
from loadbay.llm.batches import concat_ranges, broadcast_object, iter_slices
from loadbay.llm.corpus import pack_rows, unpack_rows, text_or_empty

# The pre-tokenization pattern used by the public 50k byte-level vocabularies, and the default ranks file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_50k.tiktoken"

LONG_WORD_BYTES = 64

_UNICODE_NONCHARACTER = "\uffff"
_MAX_CACHE_BYTES = 24 << 20
_MERGE_BATCH_BYTES = 1 << 19
_DECODE_BATCH_BYTES = 1 << 20

# Each token row spans bytes ``start`` to ``stop`` and stores the next token's id. A token's id is also its rank.
# Merging a pair keeps the right-hand row, since it already has the correct ``next_id``.
MERGE_WORDS_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, settled) AS (
    SELECT word, start, start + 1, id, next_id, false FROM word_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min(merged::BIGINT << 32 | stop) AS choice
            FROM tokens JOIN merges USING (id, next_id)
            WHERE NOT settled
            GROUP BY word
        ), marked AS (
            SELECT tokens.*, (choice >> 32)::INTEGER AS merged, (choice & 4294967295)::INTEGER AS seam
            FROM tokens LEFT JOIN best USING (word)
            WHERE NOT settled
        ), pairs AS (
            SELECT word, start AS pair_start FROM marked WHERE stop = seam
        )
        SELECT word,
               CASE WHEN start = seam THEN pair_start ELSE start END,
               stop,
               CASE WHEN start = seam THEN merged ELSE id END,
               CASE WHEN stop = pair_start THEN merged ELSE next_id END,
               seam IS NULL
        FROM marked LEFT JOIN pairs USING (word)
        WHERE stop IS DISTINCT FROM seam
    )
)
SELECT word, id FROM tokens WHERE settled ORDER BY start
"""

# One merge per pass is quadratic in word length. This query also applies, in the same pass, the merges guaranteed
# to come next: later pairs of the same rank, up to the first whose result would form a lower-rank pair.
MERGE_LONG_WORDS_SQL = """
WITH RECURSIVE tokens(word, start, id, settled) AS (
    SELECT word, start, id, false FROM word_bytes
    UNION ALL (
        WITH neighbours AS (
            SELECT word, start, id,
                   lag(id) OVER along AS last_id, lead(id) OVER along AS next_id, lead(id, 2) OVER along AS after_id,
                   lead(start) OVER along AS stop, row_number() OVER along AS place
            FROM tokens WHERE NOT settled
            WINDOW along AS (PARTITION BY word ORDER BY start)
        ), minimal AS (
            SELECT * FROM neighbours JOIN merges USING (id, next_id)
            QUALIFY merged = min(merged) OVER (PARTITION BY word)
        ), runs AS (
            SELECT *, place - row_number() OVER (PARTITION BY word ORDER BY place) AS run FROM minimal
        ), apart AS (
            SELECT * FROM runs QUALIFY (place - min(place) OVER (PARTITION BY word, run)) % 2 = 0
        ), in_turn AS (
            SELECT word, start, stop, merged, after_id,
                   CASE WHEN lag(place) OVER (PARTITION BY word ORDER BY place) = place - 2
                        THEN merged ELSE last_id END AS before_id
            FROM apart
        ), chosen AS (
            SELECT t.start, t.stop, t.merged
            FROM in_turn t
            LEFT JOIN merges back ON back.id = t.before_id AND back.next_id = t.merged
            LEFT JOIN merges ahead ON ahead.id = t.merged AND ahead.next_id = t.after_id
            QUALIFY t.start <= coalesce(
                min(t.start) FILTER (least(back.merged, ahead.merged) < t.merged) OVER (PARTITION BY t.word), t.start)
        )
        SELECT word, start, coalesce(merged, id), word NOT IN (SELECT word FROM minimal)
        FROM neighbours LEFT JOIN chosen USING (start)
        WHERE start NOT IN (SELECT stop FROM chosen)
    )
)
SELECT word, id FROM tokens WHERE settled ORDER BY start
"""

DECODE_TEXTS_SQL = """
SELECT text_no, CASE WHEN count(hex) = count(*) THEN unhex(string_agg(hex, '' ORDER BY place)) END AS bytes
FROM text_tokens LEFT JOIN vocabulary USING (id)
GROUP BY text_no
"""


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary as tables: ``tokens`` (id, bytes, hex) and ``merges`` (id, next_id, merged).

    ``pattern`` splits texts into words. Characters in ``unassigned`` are treated as neither letters nor digits.
    """

    tokens: pa.Table
    merges: pa.Table
    pattern: str
    unassigned: str


@functools.cache
def _find_unsupported_characters() -> str:
    """Return the characters assigned in the Unicode tables of ``regex`` but not in those of tiktoken.

    tiktoken defines the format but is used only for this check; it never receives corpus text or vocabulary ranks.
    """
    assigned = regex.sub(
        r"[\p{Cn}\p{Cs}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return encoding.decode(encoding.encode_ordinary(assigned))


def _build_character_class(characters: str) -> str:
    """Build a character class of code point ranges in Arrow's regex syntax."""
    code_points = np.unique(list(map(ord, characters)))
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs) + "]"


def build_vocabulary(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Build a vocabulary that merges any pair that concatenates to a token. ``pattern`` must have no capture group."""
    if any(bytes([byte]) not in ranks for byte in range(256)) or len(
        set(ranks.values())
    ) < len(ranks):
        raise InvalidArgumentError(
            "a vocabulary needs a token for every byte and a different rank for every token"
        )
    splits = (
        (token[:i], token[i:], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
    )
    rules = [
        (ranks[left], ranks[right], rank)
        for left, right, rank in splits
        if left in ranks and right in ranks
    ]
    merges = pa.table(
        list(np.array(rules, np.int32).reshape(-1, 3).T),
        names=["id", "next_id", "merged"],
    )
    tokens = {
        "id": pa.array(ranks.values(), pa.int32()),
        "bytes": list(ranks),
        "hex": [t.hex() for t in ranks],
    }
    return Vocabulary(pa.table(tokens), merges, pattern, _find_unsupported_characters())


def read_ranks(path: str | Path | None = None) -> dict[bytes, int]:
    """Read a local file of base64 tokens and their ranks. Defaults to ``RANKS_FILE`` in ``$TOKENIZER_DIR``."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    entries = (line.rpartition(b" ") for line in lines if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in entries}


def read_vocabulary(
    path: str | Path | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a vocabulary from a ranks file."""
    return build_vocabulary(read_ranks(path), pattern)


def _pack_token_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split ``ids`` into consecutive groups of sizes ``counts`` and pack each group into one binary value."""
    offsets = 4 * np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _concat_by_offsets(values: pa.Array, offsets: pa.Array | list[int]) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), pa.scalar(b""))


def _flatten_binary_values(
    values: pa.Array, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the binary values as one flat ``dtype`` array, along with the element count of each value."""
    flattened = np.frombuffer(
        _concat_by_offsets(values, [0, len(values)])[0].as_buffer(), dtype
    )
    return flattened, pc.binary_length(values).to_numpy() // flattened.itemsize


class _Codec:
    """A per-task BPE encoder and decoder with its own DuckDB connection and cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.from_arrow(vocabulary.merges).create("merges")
        self._db.from_arrow(vocabulary.tokens.select(["id", "hex"])).create(
            "vocabulary"
        )
        self._pattern = regex.compile(vocabulary.pattern)
        self._stand_ins = str.maketrans(
            dict.fromkeys(vocabulary.unassigned, _UNICODE_NONCHARACTER)
        )
        self._unassigned = _build_character_class(
            vocabulary.unassigned + _UNICODE_NONCHARACTER
        )
        # Seed the cache with the vocabulary: an exact token match takes precedence over the merge rules.
        token_bytes = vocabulary.tokens["bytes"].combine_chunks()
        ids = vocabulary.tokens["id"].to_numpy()
        self._whole_tokens = self._words, self._ids = token_bytes, _pack_token_ids(
            ids, np.ones(len(ids), int)
        )
        self._byte_ids = ids[
            pc.index_in(
                pa.array([bytes([byte]) for byte in range(256)]), token_bytes
            ).to_numpy()
        ]

    def __enter__(self) -> "_Codec":
        return self

    def __exit__(self, *_: object) -> None:
        self._db.close()

    def _query(
        self, sql: str, view_name: str, columns: dict[str, np.ndarray]
    ) -> pa.Table:
        self._db.register(view_name, pa.table(columns))
        return self._db.sql(sql).to_arrow_table()

    def _merge(self, words: pa.Array, sql: str) -> pa.Array:
        byte_values, lengths = _flatten_binary_values(words, "u1")
        ids = self._byte_ids[byte_values]
        next_ids = np.roll(ids, -1)
        next_ids[np.cumsum(lengths) - 1] = -1
        word_idx = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        starts = np.arange(len(ids), dtype=np.int32)
        tokens = self._query(
            sql,
            "word_bytes",
            {"word": word_idx, "start": starts, "id": ids, "next_id": next_ids},
        )
        return _pack_token_ids(
            tokens["id"].to_numpy(),
            np.bincount(tokens["word"].to_numpy(), minlength=len(words)),
        )

    def _learn(self, words: pa.Array) -> None:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._words, self._ids = self._whole_tokens
        uncached = words.filter(pc.invert(pc.is_in(words, self._words)))
        is_long = pc.greater(pc.binary_length(uncached), LONG_WORD_BYTES)
        for group, sql in (
            (uncached.filter(pc.invert(is_long)), MERGE_WORDS_SQL),
            (uncached.filter(is_long), MERGE_LONG_WORDS_SQL),
        ):
            for batch in iter_slices(group, _MERGE_BATCH_BYTES):
                self._ids = pa.concat_arrays([self._ids, self._merge(batch, sql)])
                self._words = pa.concat_arrays([self._words, batch])

    def _split(self, text: pa.Scalar, has_unassigned: bool) -> list[str]:
        text = text.as_py()
        if has_unassigned:
            return [
                text[slice(*match.span())]
                for match in self._pattern.finditer(text.translate(self._stand_ins))
            ]
        return self._pattern.findall(text)

    def encode(self, texts: pa.Array) -> pa.Array:
        has_unassigned = pc.match_substring_regex(texts, self._unassigned).to_pylist()
        word_lists = pa.array(
            map(self._split, texts, has_unassigned),
            pa.list_(pa.binary()),
            size=len(texts),
        )
        words = word_lists.values.dictionary_encode()
        self._learn(words.dictionary)
        ids = self._ids.take(
            pc.index_in(words.dictionary, self._words).take(words.indices)
        )
        return _concat_by_offsets(ids, word_lists.offsets)

    def decode(self, encoded: pa.Array) -> pa.Array:
        decoded = []
        for batch in iter_slices(encoded, _DECODE_BATCH_BYTES):
            ids, counts = _flatten_binary_values(batch, "<i4")
            text_idx = np.arange(len(batch), dtype=np.int32)
            positions = concat_ranges(counts).astype(np.int32)
            tokens = {
                "text_no": np.repeat(text_idx, counts),
                "place": positions,
                "id": ids,
            }
            result = self._query(DECODE_TEXTS_SQL, "text_tokens", tokens)
            texts = (
                result["bytes"]
                .combine_chunks()
                .cast(pa.binary())
                .take(pc.index_in(text_idx, result["text_no"]))
            )
            decoded.append(pc.if_else(counts == 0, b"", texts))
        return pa.concat_arrays(decoded)


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``. If ``verify`` is set, also add the round-tripped bytes as ``decoded``.

    No special tokens are added or recognised. A null or empty text has no tokens. Characters too recent for the
    installed tiktoken are treated as neither letters nor digits, so the ids match its output.
    """
    broadcast_vocabulary = broadcast_object(docs.sparkSession, vocabulary)

    @F.arrow_udf("token_ids binary, decoded binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _Codec(broadcast_vocabulary.value) as codec:
            for texts in (texts for batch in batches for texts in iter_slices(batch)):
                ids = codec.encode(texts)
                decoded = (
                    codec.decode(ids) if verify else pa.nulls(len(ids), pa.binary())
                )
                yield pa.StructArray.from_arrays(
                    [ids, decoded], ["token_ids", "decoded"]
                )

    encoded_docs = pack_rows(docs, encode(text_or_empty()).alias("encoded")).select(
        "row", "encoded.*"
    )
    encoded_docs = encoded_docs.withColumn(
        "n_tokens", F.shiftright(F.octet_length("token_ids"), 2).cast("long")
    )
    return unpack_rows(
        encoded_docs, "n_tokens", "token_ids", *(["decoded"] if verify else [])
    )


def decode_documents(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` decodes to, which may not be valid UTF-8.

    Null ``token_ids`` decode to empty bytes. ``decoded`` is null if an id is unknown or the last id is truncated.
    """
    broadcast_vocabulary = broadcast_object(encoded_docs.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _Codec(broadcast_vocabulary.value) as codec:
            yield from (
                codec.decode(ids) for batch in batches for ids in iter_slices(batch)
            )

    ids = F.coalesce(F.col("token_ids"), F.lit(b""))
    unknown_id = F.lit(b"\xff" * 4)
    return encoded_docs.withColumn(
        "decoded",
        decode(F.when(F.octet_length(ids) % 4 == 0, ids).otherwise(unknown_id)),
    )
