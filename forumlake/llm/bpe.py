"""Byte-level BPE encoding and decoding using the merge ranks from a ``.tiktoken`` file."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator, Mapping
from hashlib import sha256
from operator import ne
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from forumlake.llm.columns import text_udf, sanitize_text
from forumlake.llm.rank_queue import RankQueue, merge_bytes

# The published pre-tokenization pattern for these vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits assigned after Unicode 16.0. The regex module recognizes them, but tiktoken
# does not and splits them as symbols.
NEWER_CHARACTERS = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    "\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5"
    "\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)

# Each worker caches the ids of up to this many short pre-tokens (about 150 MB).
REMEMBERED_PIECES = 1_000_000
MAX_CACHED_PIECE_BYTES = 40

_DECODE_BATCH_ROWS = 256
_DIGEST_TYPE = pa.struct(
    [
        ("n_tokens", pa.int64()),
        ("ids_sha256", pa.string()),
        ("decoded_sha256", pa.string()),
    ]
)


class Tokenizer:
    """Shuffle-free column functions for encoding and decoding with a BPE vocabulary.

    ``ranks`` maps each token's bytes to its id, which is also its merge priority. It must contain
    all 256 single bytes, and is broadcast because its size doesn't grow with the data. Special
    tokens are not supported. Rows are processed independently, so duplicate rows get identical
    results and empty input gives empty output. Only the given column is read, and the caller
    aliases the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary lacks the single bytes {missing}")
        self._pattern = regex.compile(pattern)
        self._ranks = spark.sparkContext.broadcast(dict(ranks))
        # Pre-token cache: each Python worker populates its own copy and reuses it across tasks.
        self._remembered = spark.sparkContext.broadcast({})

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a vocabulary from a driver-local file of ``base64(token) rank`` lines."""
        with open(path, "rb") as vocab_file:
            entries = (line.split(b" ") for line in vocab_file if line.strip())
            return cls(
                spark, {b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    def encode(self, text: Column | str, verify: bool = False) -> Column:
        """Encode the full text as an array of token ids. Null or empty text gives an empty array.

        Each pre-token is encoded independently: as a single id if it is in the vocabulary, and
        otherwise by merging pairs in rank order, leftmost first on ties. With ``verify``, the ids
        are immediately decoded, and the job fails if the round trip doesn't reproduce the text.
        """
        pattern = self._pattern
        ranks = self._ranks
        cache = self._remembered

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(pattern, ranks.value, cache.value)
            tokens = _build_token_lookup(ranks.value) if verify else None
            for texts in batches:
                lists = encoder.encode_all(texts)
                if verify and any(
                    map(
                        ne, _iter_decoded(lists, tokens), (t.as_buffer() for t in texts)
                    )
                ):
                    raise ValueError(
                        "ids decode to another text; the pattern skips characters"
                    )
                yield lists

        return text_udf(encode_batches, pa.list_(pa.int32()))(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an id array to bytes; null if the array is null or has a null or unknown id."""
        ranks = self._ranks

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = _build_token_lookup(ranks.value)
            return (_decode_batch(lists, tokens) for lists in batches)

        return text_udf(decode_batches, pa.binary())(ids)

    def digests(self, ids: Column | str) -> Column:
        """Decode ids and return a struct of ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

        The ids are hashed as little-endian 32-bit integers. The struct is null wherever ``decode``
        returns null. When chained with ``encode``, both UDFs run in one pass and the ids never
        leave the Python worker.
        """
        ranks = self._ranks

        def digest_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = _build_token_lookup(ranks.value)
            return (
                pa.array(_iter_digests(lists, tokens), _DIGEST_TYPE)
                for lists in batches
            )

        return text_udf(digest_batches, _DIGEST_TYPE)(ids)


class _Encoder:
    """Per-task encoder. Ids are stored as little-endian bytes, which are cheap to concatenate."""

    def __init__(
        self,
        pattern: regex.Pattern,
        ranks: Mapping[bytes, int],
        cache: dict[str, bytes],
    ) -> None:
        self.pattern = pattern
        self.ranks = ranks
        self.remembered = cache
        self.queue = RankQueue(max(ranks.values()) + 1)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        get_cached = self.remembered.get
        encode_piece = self.encode_piece
        ids, offsets = bytearray(), [0]
        has_newer_chars = pc.match_substring_regex(texts, NEWER_CHARACTERS).to_pylist()
        for text, mask_newer_chars in zip(texts, has_newer_chars, strict=True):
            pieces = self.split(text.as_py(), mask_newer_chars)
            ids += b"".join(
                [get_cached(piece) or encode_piece(piece) for piece in pieces]
            )
            offsets.append(len(ids) // 4)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.frombuffer(ids, "<i4")
        )

    def split(self, text: str, mask_newer_chars: bool) -> list[str]:
        """Split text into pre-tokens, optionally treating ``NEWER_CHARACTERS`` as symbols."""
        if not mask_newer_chars:
            return self.pattern.findall(text, concurrent=False)
        matches = self.pattern.finditer(regex.sub(NEWER_CHARACTERS, "\ufffd", text))
        return [text[match.start() : match.end()] for match in matches]

    def encode_piece(self, piece: str) -> bytes:
        piece_bytes = piece.encode()
        token_id = self.ranks.get(piece_bytes)
        ids = (
            merge_bytes(piece_bytes, self.ranks, self.queue)
            if token_id is None
            else [token_id]
        )
        encoded = pack(f"<{len(ids)}i", *ids)
        if len(piece_bytes) <= MAX_CACHED_PIECE_BYTES:
            if len(self.remembered) >= REMEMBERED_PIECES:
                self.remembered.clear()
            self.remembered[piece] = encoded
        return encoded


def _build_token_lookup(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def _decode_batch(lists: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    ids = lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    offsets = np.append(0, np.cumsum(lists.value_lengths().fill_null(0))).astype(
        np.int32
    )
    token_bytes = tokens.take(pc.if_else(in_range, ids, None))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=lists.is_null()), b""
    )


def _iter_decoded(
    lists: pa.ListArray, tokens: pa.BinaryArray
) -> Iterator[bytes | None]:
    for start in range(0, len(lists), _DECODE_BATCH_ROWS):
        yield from _decode_batch(
            lists.slice(start, _DECODE_BATCH_ROWS), tokens
        ).to_pylist()


def _iter_digests(
    lists: pa.ListArray, tokens: pa.BinaryArray
) -> Iterator[tuple | None]:
    for ids, decoded in zip(lists, _iter_decoded(lists, tokens), strict=True):
        if decoded is None:
            yield None
        else:
            id_array = ids.values.to_numpy().astype("<u4")
            yield len(id_array), sha256(id_array).hexdigest(), sha256(
                decoded
            ).hexdigest()
