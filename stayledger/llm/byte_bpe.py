"""Byte-level BPE: text to token ids with character offsets, and back.

The vocabulary is a rank file (base64 token, rank). The `tokenizers` library
encodes each distinct piece of the split pattern once per task; texts are then
assembled from those pieces. Token ids and offsets are packed as little-endian
unsigned 32-bit integers, the form in which token files are usually stored.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from stayledger.llm.text_batches import with_text_columns

#: Where one piece of text ends and the next begins; tokens never cross pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces a task remembers before it starts afresh; this bounds memory, not results.
REMEMBERED_PIECES = 300_000

#: Text encoded at once.
BATCH_BYTES = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file on the machine that plans the job."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


def piece_tokenizer(ranks: dict[bytes, int]):
    """A tokenizer for single pieces that merges the pair of lowest joint rank first."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    characters = byte_characters()
    written = {token: "".join(characters[byte] for byte in token) for token in ranks}
    merges = [
        (written[token[:cut]], written[token[cut:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    vocabulary = {written[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


class TextEncoder:
    """Encodes texts from a growing table of encoded pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = piece_tokenizer(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        # Of each token: the characters that begin in it, and whether it begins inside one.
        self.begun, self.inside = np.zeros((2, max(ranks.values()) + 1), np.int32)
        for token, rank in ranks.items():
            self.begun[rank] = sum(byte & 0xC0 != 0x80 for byte in token)
            self.inside[rank] = token[0] & 0xC0 == 0x80
        self.forget()

    def forget(self) -> None:
        self.row: dict[str, int] = defaultdict(itertools.count().__next__)
        self.ids = np.empty(0, np.uint32)
        self.first = self.count = np.empty(0, np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces that were just given the next rows of the table."""
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(counts) - counts])
        self.count = np.concatenate([self.count, counts])
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(ids), np.uint32)])

    def __call__(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Packed ids and packed character starts of each text."""
        if len(self.row) > REMEMBERED_PIECES:
            self.forget()
        pieces = [self.split(text or "") for text in texts]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        rows = np.fromiter(map(self.row.__getitem__, itertools.chain.from_iterable(pieces)), np.int64, sizes.sum())
        if len(self.row) > len(self.count):
            self.learn(list(itertools.islice(self.row, len(self.count), None)))

        counts = self.count[rows]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(self.first[rows] - ends + counts, counts) + np.arange(counts.sum())]
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
        before = np.concatenate([[0], np.cumsum(self.begun[ids])])
        starts = before[:-1] - self.inside[ids] - np.repeat(before[cuts[:-1]], np.diff(cuts))
        spans = list(itertools.pairwise(cuts.tolist()))
        packed = ids.astype("<u4", copy=False), starts.astype("<u4")
        return tuple([values[a:b].tobytes() for a, b in spans] for values in packed)


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Add `token_ids` and `token_starts` to every document.

    Both are packed unsigned 32-bit integers; a start is the position of the
    character that holds the token's first byte. A null text has no tokens, and
    columns that already carry these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    added = StructType([StructField("token_ids", BinaryType()), StructField("token_starts", BinaryType())])

    def start():
        encoder = TextEncoder(shared.value)
        return lambda batch: encoder(batch.column(text).to_pylist())

    return with_text_columns(docs, text, added, start, BATCH_BYTES)


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids") -> DataFrame:
    """Add `decoded`, the bytes that the packed ids stand for.

    Bytes are joined before anyone reads them as text, so a character split over
    several tokens comes back whole. Null ids give empty bytes.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def start():
        token_of = {rank: token for token, rank in shared.value.items()}.__getitem__
        return lambda batch: [
            [b"".join(map(token_of, np.frombuffer(x or b"", "<u4").tolist())) for x in batch.column(ids).to_pylist()]
        ]

    return with_text_columns(tokens, ids, StructType([StructField("decoded", BinaryType())]), start, BATCH_BYTES)


def run_token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = read_ranks(vocabulary or default_vocabulary())
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, ranks).drop("text", "token_starts"), ranks).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
