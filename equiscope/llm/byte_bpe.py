"""Byte-level BPE encoding and decoding by a sentencepiece model made from a rank file.

The ranks are written directly into a sentencepiece BPE model: each token's bytes are mapped to
printable characters, its score is its negative rank, and normalisation is the identity. Such a
model merges exactly the pairs that the ranks ask for, so each pre-token gets the ids that the
ranks define. Decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from equiscope.llm import pretokens

#: Encoded pre-tokens that a worker remembers before it starts afresh, and the longest it remembers.
REMEMBERED = 150_000
REMEMBERED_CHARS = 64


def read_ranks(rank_file: str) -> list[bytes]:
    """The tokens' bytes by rank, from a file of lines `base64 rank`; ranks must run from 0 without gaps."""
    ranked = {int(rank): base64.b64decode(token)
              for token, rank in (line.split() for line in Path(rank_file).read_bytes().splitlines() if line)}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"ranks in {rank_file} have gaps")
    return [ranked[rank] for rank in range(len(ranked))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the ranks of `tokens`; the id after them is unknown text."""
    char_of = pretokens.byte_alphabet()
    model = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(char_of[byte] for byte in token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts to ids."""

    def __init__(self, tokens: list[bytes]):
        self._model = SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self._chars = {byte: char for byte, char in enumerate(pretokens.byte_alphabet())}
        self._known: dict[str, bytes] = {}  # each pre-token's ids, four bytes each

    def encode(self, text: str) -> np.ndarray:
        pieces = pretokens.split(text)
        rest = list(set(pieces).difference(self._known))
        if rest:
            mapped = [piece.encode().decode("latin-1").translate(self._chars) for piece in rest]
            found = self._model.encode(mapped, num_threads=1)
            merged = {piece: array("i", ids).tobytes() for piece, ids in zip(rest, found, strict=True)}
            if len(self._known) + len(merged) > REMEMBERED:
                self._known = {piece: self._known[piece] for piece in set(pieces) - merged.keys()}
            self._known |= merged
        ids = np.frombuffer(b"".join(map(self._known.__getitem__, pieces)), np.int32)
        for piece in rest:
            if len(piece) > REMEMBERED_CHARS:
                del self._known[piece]
        return ids


def decode(tokens: Sequence[bytes], ids: np.ndarray) -> bytes:
    """The bytes that `ids` stand for."""
    return b"".join(map(tokens.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=1)
def _codec(tokens: tuple[bytes, ...]) -> ByteBpe:
    return ByteBpe(list(tokens))


def _id_lists(found: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.zeros(0, np.int32))


def with_token_ids(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """`docs` with a column `ids`: the whole `text` as token ids, without special tokens.

    With `decoded`, a binary column of that name holds the bytes that the ids decode to, from the same pass and the same
    copy of the vocabulary. A null or empty text has an empty list. Existing columns of these names are replaced, all
    other columns and repeated rows stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(rank_file)))  # as large as the vocabulary

    @F.arrow_udf("array<int>")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for batch in texts:
            yield _id_lists([codec.encode(x.as_py() or "") for x in batch])

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both_ways(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for batch in texts:
            found = [codec.encode(x.as_py() or "") for x in batch]
            back = pa.array([decode(shared.value, own) for own in found], pa.binary())
            yield pa.StructArray.from_arrays([_id_lists(found), back], ["ids", "decoded"])

    if decoded is None:
        return docs.withColumn(ids, encoded(F.col(text)))
    found = docs.withColumn("__both", both_ways(F.col(text)))
    return found.withColumns({ids: F.col("__both.ids"), decoded: F.col("__both.decoded")}).drop("__both")


def with_decoded_bytes(docs: DataFrame, rank_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """`docs` with a binary column `decoded`: the bytes that the list `ids` stands for; none for null or no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(rank_file)))

    @F.arrow_udf("binary")
    def bytes_of(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = shared.value
        for batch in lists:
            values, ends = batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_numpy()
            yield pa.array([decode(tokens, values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())

    return docs.withColumn(decoded, bytes_of(F.coalesce(F.col(ids), F.array().cast("array<int>"))))
