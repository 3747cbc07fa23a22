"""How the tokens of one tokenizer line up with those of another on the same text.

Both tokenizers cut a text's bytes at token ends. Merging the two sorted lists of
ends gives all that an alignment holds: between two neighbouring ends lies exactly
one token of either side, so each distinct end is a link, and an end that both
lists share closes a group.

The merge is cut by merge-path partitioning. Seen as a path through a grid of A ends
by B ends, it crosses each diagonal once, where a binary search finds it. Diagonals at
equal distances thus part it into pieces of equal work that know where they start.
The pieces advance in step, one end each at a time, as the elements of a few
arrays; a text of any length is spread over as many pieces as it needs. An end that
the border of two pieces cuts in half is known by the end before it, and groups are
numbered along the whole path, so those that span pieces come out whole.

How often the corpus links two tokens is only known once all texts are aligned.
Texts are therefore kept in blocks, with the distinct pairs of a block and how often
each text has them. Each pair's count is sent back to the blocks that asked for it, so
no task and no executor ever holds the pairs of the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandgrid.llm.bpe import SPLIT_PATTERN
from demandgrid.llm.text import chunks
from demandgrid.session import ship_package, work_path

#: Ends that each piece of a merge takes.
PIECE = 128
#: Blocks that one task puts together with the counts of their pairs, each some ten thousand.
TASK_BLOCKS = 16
_LAST = np.iinfo(np.int64).max
MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def merge_path(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge two ascending arrays: for each step the next places in ``a`` and ``b``, and whether it took ``a``.

    Of equal values, that of ``a`` comes first.
    """
    steps = len(a) + len(b)
    diagonals = np.arange(0, steps, piece)
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    ends_a, ends_b = np.append(a, _LAST), np.append(b, _LAST)
    while (low < high).any():
        middle = (low + high) >> 1
        further = (low < high) & (ends_a[middle] <= ends_b[np.maximum(diagonals - middle - 1, 0)])
        high = np.where(further | (low >= high), high, middle)
        low = np.where(further, middle + 1, low)
    i, j = low, diagonals - low
    at_a, at_b = np.empty((piece, len(i)), np.int32), np.empty((piece, len(i)), np.int32)
    took_a = np.empty((piece, len(i)), bool)
    for step in range(piece):
        at_a[step], at_b[step] = i, j
        took_a[step] = first = ends_a[i] <= ends_b[j]
        i = np.minimum(i + first, len(a))
        j = np.minimum(j + ~first, len(b))
    return tuple(part.T.ravel()[:steps] for part in (at_a, at_b, took_a))


def byte_characters() -> dict[str, int]:
    """The byte behind each character in which byte-level vocabularies are written.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _digits(size: int) -> np.ndarray:
    """The decimal digits of all numbers below ``size``, zeros in front left out, each with room for one more byte."""
    width = len(str(size))
    table = np.zeros((size, width + 1), np.uint8)
    numbers = np.arange(size)
    for place in range(width):
        power = 10 ** (width - 1 - place)
        table[:, place] = np.where((numbers >= power) | (power == 1), numbers // power % 10 + ord("0"), 0)
    return table


class TokenizerPair:
    """A byte-level BPE vocabulary (A) and a piece model with byte fallback (B); built where it is used."""

    def __init__(self, byte_level_path: str, piece_path: str):
        with open(byte_level_path, "rb") as file:
            self._json = file.read()
        with open(piece_path, "rb") as file:
            self._model = file.read()

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        parsed = json.loads(self._json)
        special = {t["content"] for t in parsed["added_tokens"]}
        known = byte_characters()
        return {bytes(map(known.__getitem__, t)): i for t, i in parsed["model"]["vocab"].items() if t not in special}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def pieces(self) -> list[bytes]:
        """The bytes of each B token."""
        b = self.processor
        texts = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        return [bytes([int(t[3:5], 16)]) if b.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(texts)]

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of bytes of each A and each B token."""
        a = np.zeros(max(self.ranks.values()) + 1, np.int64)
        for token, i in self.ranks.items():
            a[i] = len(token)
        return a, np.array([len(p) for p in self.pieces], np.int64)

    @cached_property
    def digits(self) -> np.ndarray:
        return _digits(max(map(len, self.sizes)))

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """A and B token ids of a space and each text; none where the tokens' bytes are not those of the text."""
        none = np.empty(0, np.int64)
        ids_a, ids_b = [], []
        for text, ids in zip(texts, self.processor.encode([t or "" for t in texts], num_threads=1)):
            spaced = " " + (text or "")
            whole = bool(text) and b"".join(map(self.pieces.__getitem__, ids)) == spaced.encode()
            # A loses no byte: its vocabulary has a token for each.
            ids_a.append(self.encoding.encode_to_numpy(spaced, disallowed_special=()).astype(np.int64) if whole else none)
            ids_b.append(np.array(ids, np.int64) if whole else none)
        return ids_a, ids_b


class Alignment:
    """The aligned tokens of several texts, laid end to end."""

    def __init__(self, pair: TokenizerPair, texts: list[str | None]):
        self.pair = pair
        ids_a, ids_b = pair.encode(texts)
        self.n_a, self.n_b = (np.array([len(x) for x in ids], np.int64) for ids in (ids_a, ids_b))
        self.a, self.b = np.concatenate(ids_a), np.concatenate(ids_b)
        size_a, size_b = pair.sizes
        ends_a, ends_b = np.cumsum(size_a[self.a]), np.cumsum(size_b[self.b])
        at_a, at_b, took_a = merge_path(ends_a, ends_b)
        #: Whether an A or B token ends where one of the other side does.
        self.closes_a, self.closes_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
        shared = np.flatnonzero(~took_a & (at_a > 0))
        shared = shared[ends_a[at_a[shared] - 1] == ends_b[at_b[shared]]]
        self.closes_a[at_a[shared] - 1] = True
        self.closes_b[at_b[shared]] = True
        new = np.ones(len(at_a), bool)
        new[shared] = False
        #: The places of the linked tokens, in order of the text.
        self.link_a, self.link_b = at_a[new], at_b[new]
        self.text_of_link = np.repeat(np.arange(len(texts)), self.n_a)[self.link_a]
        self.n_links = np.bincount(self.text_of_link, minlength=len(texts))
        groups = np.append(0, np.cumsum(self.closes_a))
        stops = np.cumsum(self.n_a)
        self.n_groups = groups[stops] - groups[stops - self.n_a]

    def groups(self) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: decimal ids in order, empty without tokens."""
        borders = [np.append(0, np.flatnonzero(c) + 1) for c in (self.closes_a, self.closes_b)]
        group_a, group_b = (np.cumsum(c) - c for c in (self.closes_a, self.closes_b))
        place_a = np.arange(len(self.a)) + borders[1][group_a]
        place_b = np.arange(len(self.b)) + borders[0][group_b + 1] if len(self.b) else group_b
        written = np.empty((len(self.a) + len(self.b), self.pair.digits.shape[1]), np.uint8)
        for place, ids, closes, mark in ((place_a, self.a, self.closes_a, "|"), (place_b, self.b, self.closes_b, ";")):
            written[place] = self.pair.digits[ids]
            written[place, -1] = np.where(closes, ord(mark), ord(","))
        stops = np.cumsum(self.n_a + self.n_b)
        used = written != 0
        ends = np.append(0, np.cumsum(used.sum(axis=1)))[np.append(0, stops)].tolist()
        characters = written[used].tobytes()
        return [characters[start : max(start, end - 1)] for start, end in zip(ends, ends[1:])]

    def pairs(self) -> tuple[np.ndarray, ...]:
        """How often each text links which tokens: text, A id, B id and number of links."""
        width_a, width_b = (len(s) for s in self.pair.sizes)
        codes = (self.text_of_link * width_a + self.a[self.link_a]) * width_b + self.b[self.link_b]
        codes, counts = np.unique(codes, return_counts=True)
        return codes // (width_a * width_b), codes // width_b % width_a, codes % width_b, counts


def _blocks(docs: DataFrame, pair: TokenizerPair, digest: bool) -> DataFrame:
    """Aligned texts in blocks: the rows with their measures, the block's pairs, and the pairs of each row."""
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[docs[c] for c in others]).alias("row"), docs["text"].alias("text"))
    measured = T.StructType([rows.schema["row"], *[T.StructField(m, T.LongType()) for m in MEASURES], T.StructField("groups", T.StringType())])
    lists = T.StructType.fromDDL("pairs array<struct<a int, b int, n long>>, sizes array<int>, own array<int>, times array<int>")
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("rows", T.ArrayType(measured)), *lists.fields])
    shared = docs.sparkSession.sparkContext.broadcast(pair)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for part in chunks(batch.column("text").to_pylist()):
                found = Alignment(shared.value, part)
                groups = found.groups()
                if digest:
                    groups = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]
                text, a, b, n = found.pairs()
                codes, own = np.unique(a << 32 | b, return_inverse=True)
                row = batch.column("row").slice(done, len(part))
                columns = [pa.array(getattr(found, m), pa.int64()) for m in MEASURES]
                groups = pa.array([g if digest else g.decode() for g in groups], pa.string())
                measures = pa.StructArray.from_arrays([row, *columns, groups], ["row", *MEASURES, "groups"])
                totals = np.bincount(own, weights=n, minlength=len(codes)).astype(np.int64)
                pairs = pa.StructArray.from_arrays(
                    [pa.array(codes >> 32, pa.int32()), pa.array(codes & 0xFFFFFFFF, pa.int32()), pa.array(totals)], ["a", "b", "n"]
                )
                sizes = np.bincount(text, minlength=len(part))
                found_lists = [measures, pairs, *(pa.array(x, pa.int32()) for x in (sizes, own, n))]
                whole = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in found_lists]
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *whole], names=schema.names)
                done, block = done + len(part), block + 1

    return rows.mapInArrow(align, schema)


def align_tokens(docs: DataFrame, byte_level_path: str | None = None, piece_path: str | None = None, digest: bool = False) -> DataFrame:
    """Align the tokens that two tokenizers give each text of ``docs``, with a space before it.

    A is a byte-level BPE vocabulary in JSON, B a piece model with byte fallback; by
    default those in ``TOKENIZER_DIR``. Returns the columns of ``docs`` but ``text``, and:
    ``n_a`` and ``n_b`` (tokens), ``n_groups`` (runs of tokens between ends that A and
    B share), ``n_links`` (pairs of an A and a B token that overlap), ``groups`` (their
    ids, as ``a1,a2|b1;a3|b2,b3``; with ``digest`` the SHA-256 of that), ``count_sum``
    (over the links, how many links of all texts hold the same two ids) and ``n_best``
    (links whose ids are the pair that holds the B id most often). Columns of ``docs`` with
    these names are replaced.

    Null and empty texts, and texts that B does not reproduce byte for byte, have no
    tokens: their numbers are 0 and ``groups`` is empty. Repeated rows each count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = os.environ.get("TOKENIZER_DIR", "")
    pair = TokenizerPair(
        byte_level_path or os.path.join(folder, "byte_bpe_50k.json"), piece_path or os.path.join(folder, "piece_bpe_32k.model")
    )
    path = work_path(spark, "alignment", fresh=True)
    _blocks(docs, pair, digest).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)

    asked = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.*")
    counts = asked.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy(F.col("b").alias("_b")).agg(F.max("count").alias("highest"))
    counts = counts.join(highest, F.col("b") == F.col("_b")).select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    # Dealt by their number: blocks are small where they are stored, and large once their answers are lists.
    tasks = 1 + blocks.count() // TASK_BLOCKS
    answers = asked.drop("n").join(counts, ["a", "b"]).repartition(tasks, "block").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "count", "best"))).alias("known"))

    names = [*MEASURES, "groups", "n_best", "count_sum"]
    scored = T.StructType([*blocks.schema["rows"].dataType.elementType.fields, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, sizes, own, times, known = (batch.column(c)[i].values for c in ("rows", "sizes", "own", "times", "known"))
                stops = np.cumsum(sizes.to_numpy())
                sums = []
                for values in (known.field("best").to_numpy(zero_copy_only=False), known.field("count").to_numpy()) if known else ():
                    total = np.append(0, np.cumsum(values.astype(np.int64)[own.to_numpy()] * times.to_numpy()))
                    sums.append(pa.array(np.diff(total[np.append(0, stops)])))
                sums = sums or [pa.array(np.zeros(len(rows), np.int64))] * 2
                yield pa.RecordBatch.from_arrays([*rows.flatten(), *sums], names=scored.names)

    answered = blocks.drop("pairs").repartition(tasks, "block").join(answers, "block", "left").mapInArrow(score, scored)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "text" and c not in names]
    return answered.select(*kept, *names)
