"""Byte-level BPE encoding and decoding with a ready vocabulary.

Texts are split into pieces at the borders that ``SPLIT_PATTERN`` sets, found for
a whole batch at a time, and every distinct piece is encoded once. Pieces of
similar length form the rows of a padded matrix of token ids. In each round every row merges its leftmost pair of lowest rank; all
rows lose exactly one symbol, so the matrix is compacted by one column, and
finished rows leave it. Pair ranks come from an open-addressing hash table held
in two arrays.

Token ids travel as packed little-endian unsigned 32-bit integers, the form in
which training shards store them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.llm.text import chunks, sequence_hashes
from demandgrid.session import ship_package

#: Splits a text into pieces that are encoded one by one: contractions, words,
#: numbers, other symbols (each with one leading space at most) and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Character classes: letters, numbers, white space, others, and the end of a text.
_OTHER, _LETTER, _NUMBER, _SPACE, _END = range(5)
_END_MARK = 0x110000

NO_PAIR = np.int32(2**31 - 1)
_EMPTY = np.uint64(2**64 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Pieces of more bytes are encoded one at a time.
_LONG = 256
#: Characters of text whose distinct pieces are encoded together.
_AT_ONCE = 1 << 18


def character_classes() -> np.ndarray:
    """The class of every code point, and of the mark that ends a text."""
    points = np.arange(_END_MARK, dtype="<u4")
    points[0xD800:0xE000] = 0
    every = points.tobytes().decode("utf-32-le")
    classes = np.full(_END_MARK + 1, _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            classes[run.start() : run.end()] = kind
    classes[_END_MARK] = _END
    return classes


def piece_starts(points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the pieces of ``SPLIT_PATTERN`` begin in texts that each end with the end mark.

    Runs of one class are pieces. Of white space before another class the last
    character stands alone, or joins the run after it if it is a space. An
    apostrophe takes a contraction's letters from the run after it.
    """
    kinds = classes[points]
    starts = np.ones(len(points), bool)
    starts[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _END)
    after_space = np.flatnonzero(starts[1:] & (kinds[:-1] == _SPACE) & (kinds[1:] != _END)) + 1
    starts[after_space - 1] = True
    starts[after_space[points[after_space - 1] == ord(" ")]] = False
    quotes = np.flatnonzero(starts[:-1] & (points[:-1] == ord("'")) & (kinds[1:] == _LETTER))
    first, second = points[quotes + 1], points[np.minimum(quotes + 2, len(points) - 1)]
    short = np.isin(first, [ord(c) for c in "stmd"])
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (first == ord(a)) & (second == ord(b))
    starts[quotes[short | long] + 1] = False
    starts[quotes[short] + 2] = True
    starts[quotes[long] + 3] = True
    return starts


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, as many as its size says, end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - (ends - sizes), sizes)


class Vocabulary:
    """Token ranks with the hash table of all pairs that merge into a token."""

    def __init__(self, ranks: dict[bytes, int]):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"not a byte-level vocabulary: {len(missing)} single bytes have no token")
        self.ranks = ranks
        self.classes = character_classes()
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        keys = np.array([k for k, _ in pairs], np.uint64)
        values = np.array([v for _, v in pairs], np.int32)
        bits = max(4, int(len(pairs) * 3).bit_length())
        self.shift = np.uint64(64 - bits)
        self.slots = np.full(1 << bits, _EMPTY, np.uint64)
        self.values = np.full(1 << bits, NO_PAIR, np.int32)
        at = (keys * _SPREAD) >> self.shift
        while len(keys):
            free = self.slots[at] == _EMPTY
            self.slots[at[free]] = keys[free]
            placed = self.slots[at] == keys
            self.values[at[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            at = (at[~placed] + np.uint64(1)) & np.uint64((1 << bits) - 1)

        known = list(ranks)
        _, counts = self.encode_pieces(np.frombuffer(b"".join(known), np.uint8), np.array([len(t) for t in known]))
        self.unreachable = {known[i]: ranks[known[i]] for i in np.flatnonzero(counts > 1).tolist()}
        self.longest_unreachable = max(map(len, self.unreachable), default=0)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair merges into, or ``NO_PAIR``."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        at = (keys * _SPREAD) >> self.shift
        found = np.full(keys.shape, NO_PAIR, np.int32)
        pending = np.arange(keys.size)
        keys, at, flat = keys.ravel(), at.ravel(), found.ravel()
        while len(pending):
            slots = self.slots[at]
            hit = slots == keys
            flat[pending[hit]] = self.values[at[hit]]
            on = ~hit & (slots != _EMPTY)
            pending, keys = pending[on], keys[on]
            at = (at[on] + np.uint64(1)) & np.uint64(len(self.slots) - 1)
        return flat.reshape(found.shape)

    def encode_pieces(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of the pieces that ``data`` holds end to end, and how many each piece has."""
        begins = np.cumsum(lengths) - lengths
        counts = np.zeros(len(lengths), np.int64)
        parts, owners = [], []
        sizes = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for bits in np.unique(sizes[(lengths > 0) & (lengths <= _LONG)]).tolist():
            rows = np.flatnonzero((sizes == bits) & (lengths > 0))
            for k in range(0, len(rows), step := max(1, (1 << 18) >> bits)):
                for done, ids, n in self._encode_bucket(data, begins, lengths, rows[k : k + step]):
                    counts[done] = n
                    parts.append(ids)
                    owners.append(np.repeat(done, n))
        for i in np.flatnonzero(lengths > _LONG).tolist():
            ids = self._encode_long(data[begins[i] : begins[i] + lengths[i]])
            counts[i] = len(ids)
            parts.append(ids)
            owners.append(np.full(len(ids), i))
        if not parts:
            return np.empty(0, np.int32), counts
        return np.concatenate(parts)[np.argsort(np.concatenate(owners), kind="stable")], counts

    def _encode_bucket(
        self, data: np.ndarray, begins: np.ndarray, lengths: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pieces of similar length; yields those that a round finds finished, with their ids."""
        left = lengths[rows]
        columns = np.arange(left.max())
        ids = self.byte_ids[data[np.minimum(begins[rows][:, None] + columns, len(data) - 1)]]
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        ranks[columns[None, 1:] >= left[:, None]] = NO_PAIR
        while len(rows):
            numbers = np.arange(len(rows))
            lowest = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), int)
            rank = ranks[numbers, lowest] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            live = rank != NO_PAIR
            if not live.all():
                done = ids[~live]
                yield rows[~live], done[columns[None, : done.shape[1]] < left[~live][:, None]], left[~live]
                rows, ids, ranks, left = rows[live], ids[live], ranks[live], left[live]
                lowest, rank, numbers = lowest[live], rank[live], numbers[: len(rows)]
            if not len(rows):
                return
            ids = np.where(columns[None, : ids.shape[1] - 1] <= lowest[:, None], ids[:, :-1], ids[:, 1:])
            ids[numbers, lowest] = rank
            left = left - 1
            ranks = np.where(columns[None, : ranks.shape[1] - 1] < lowest[:, None], ranks[:, :-1], ranks[:, 1:])
            before, after = lowest > 0, lowest + 1 < left
            ranks[numbers[before], lowest[before] - 1] = self.pair_ranks(
                ids[numbers[before], lowest[before] - 1], rank[before]
            )
            ranks[numbers[after], lowest[after]] = self.pair_ranks(rank[after], ids[numbers[after], lowest[after] + 1])

    def _encode_long(self, piece: np.ndarray) -> np.ndarray:
        """One long piece. A round merges all places of the lowest rank from left to right,
        or the leftmost alone where a merge brings forth a pair of lower rank."""
        ids = self.byte_ids[piece]
        while len(ids) > 1:
            ranks = self.pair_ranks(ids[:-1], ids[1:])
            rank = ranks.min()
            if rank == NO_PAIR:
                break
            places = np.flatnonzero(ranks == rank)
            run = np.cumsum(np.diff(places, prepend=-2) != 1)
            first = places[np.searchsorted(run, run)]
            places = places[(places - first) % 2 == 0]
            merged = ids.copy()
            merged[places] = rank
            keep = np.ones(len(ids), bool)
            keep[places + 1] = False
            previous = np.flatnonzero(keep)[np.searchsorted(np.flatnonzero(keep), places) - 1]
            left = self.pair_ranks(merged[previous], merged[places])[places > 0]
            following = np.minimum(places + 2, len(ids) - 1)
            right = self.pair_ranks(merged[places], ids[following])[places + 2 < len(ids)]
            if len(places) > 1 and min(left.min(initial=NO_PAIR), right.min(initial=NO_PAIR)) < rank:
                places = places[:1]
                merged = ids.copy()
                merged[places] = rank
                keep[:] = True
                keep[places + 1] = False
            ids = merged[keep]
        return ids

    def encode_texts(self, texts: list[str | None]) -> list[bytes]:
        """The packed token ids of each text."""
        out = []
        for part in chunks(texts, _AT_ONCE):
            mark = _END_MARK.to_bytes(4, "little")
            points = np.frombuffer(b"".join((text or "").encode("utf-32-le") + mark for text in part), "<u4")
            starts = np.flatnonzero(piece_starts(points, self.classes))
            spans = np.diff(starts, append=len(points))
            _, first, piece_of = np.unique(
                sequence_hashes(points, starts) + spans.astype(np.uint64), return_index=True, return_inverse=True
            )
            wanted = points[_ranges(starts[first], spans[first])]
            widths = (wanted != _END_MARK) * (1 + (wanted > 0x7F) + (wanted > 0x7FF) + (wanted > 0xFFFF))
            lengths = np.add.reduceat(widths, np.cumsum(spans[first]) - spans[first])
            data = wanted[wanted != _END_MARK].tobytes().decode("utf-32-le").encode("utf-8")
            ids, counts = self._known_or_encoded(np.frombuffer(data, np.uint8), lengths)
            sizes = counts[piece_of]
            packed = ids.astype("<u4")[_ranges((np.cumsum(counts) - counts)[piece_of], sizes)]
            text_ends = np.cumsum(sizes)[points[starts] == _END_MARK].tolist()
            out += [packed[a:b].tobytes() for a, b in zip([0, *text_ends], text_ends)]
        return out

    def _known_or_encoded(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces, but for those that are tokens which no merges lead to."""
        ids, counts = self.encode_pieces(data, lengths)
        if not self.unreachable:
            return ids, counts
        begins, stops = np.cumsum(lengths) - lengths, np.cumsum(counts)
        swapped = {}
        for i in np.flatnonzero((counts > 1) & (lengths <= self.longest_unreachable)).tolist():
            token = self.unreachable.get(data[begins[i] : begins[i] + lengths[i]].tobytes())
            if token is not None:
                swapped[i] = token
        if swapped:
            keep = np.ones(len(ids), bool)
            for i, token in swapped.items():
                at = stops[i] - counts[i]
                ids[at] = token
                keep[at + 1 : stops[i]] = False
                counts[i] = 1
            ids = ids[keep]
        return ids, counts

    def decode(self, packed: bytes | None) -> bytes:
        """The bytes of packed token ids."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


class Tokenizer:
    """Encodes and decodes columns with a vocabulary that every executor holds once."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """``path`` names a rank file; by default the multilingual one in ``TOKENIZER_DIR``."""
        ship_package(spark)
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary.load(path))

    def encode(self, text: Column) -> Column:
        """Packed token ids of a text column; null and empty texts give no ids."""
        vocabulary = self._vocabulary

        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series(vocabulary.value.encode_texts(batch.tolist()), dtype=object)

        return F.pandas_udf(encode, "binary")(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed token ids stand for."""
        vocabulary = self._vocabulary

        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series([vocabulary.value.decode(ids) for ids in batch], dtype=object)

        return F.pandas_udf(decode, "binary")(ids)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with their ``token_ids`` (packed) and ``n_tokens``.

    Null and empty texts get no tokens; repeated rows are encoded alike; other
    columns stay, but for columns of these two names, which are replaced.
    """
    tokenizer = Tokenizer(docs.sparkSession, path)
    return docs.withColumn("token_ids", tokenizer.encode(F.col("text"))).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")
    )
