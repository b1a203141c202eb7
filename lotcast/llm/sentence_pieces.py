"""SentencePiece encoding with seeded BPE dropout, and lossless decoding.

Neither operation requires a shuffle. The vocabulary (about 1 MB) is serialized in the task closure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.llm.arrays import lengths_to_offsets, iter_batch_ranges
from lotcast.llm.frames import with_struct_fields
from lotcast.llm.merges import NO_PIECE, Encoder, PieceModel
from lotcast.llm.texts import Texts

_BATCH_BYTES = 1 << 20


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, adding ``token_ids``, ``n_tokens`` and ``lossless`` (whether the text round-trips).

    Each candidate merge is skipped with probability ``dropout``, based on a hash of ``seed``, the row id,
    the text position and the piece. Reruns and duplicate rows therefore produce the same ids, while a different
    seed or id changes the segmentation. With ``dropout=0`` the ids match SentencePiece, except that a literal
    U+2581 is encoded as bytes so it does not decode to a space. With ``dropout=1`` tokens are single characters.

    Null text is treated as empty and produces no tokens. A null id is a valid key. Invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")

    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = Encoder(model, dropout)
        for text_array, dropout_keys in batches:
            texts = Texts.of(text_array)
            for start, stop in iter_batch_ranges(texts.offsets, _BATCH_BYTES):
                chunk = texts.between(start, stop)
                ids, offsets = encoder.encode(
                    chunk, dropout_keys[start:stop].to_numpy()
                )
                lossless = pc.equal(
                    model.decode(ids, offsets).to_arrow(), chunk.to_arrow()
                )
                fields = (
                    pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                    np.diff(offsets),
                    lossless,
                )
                yield pa.StructArray.from_arrays(
                    fields, ["token_ids", "n_tokens", "lossless"]
                )

    encode_udf = F.arrow_udf(
        encode, "token_ids array<int>, n_tokens bigint, lossless boolean"
    )
    dropout_key = F.xxhash64(F.lit(seed).cast("bigint"), F.col(id_col).cast("string"))
    return with_struct_fields(
        docs, encode_udf(F.make_valid_utf8(F.col(text_col).cast("string")), dropout_key)
    )


def decode_tokens(
    df: DataFrame,
    model: PieceModel,
    tokens_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode each array of token ids into ``text_col``.

    A null array decodes to an empty string. Null, control and out-of-vocabulary ids are skipped,
    and byte pieces that are not valid UTF-8 are replaced with U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_lists in batches:
            offsets = lengths_to_offsets(
                token_lists.value_lengths().fill_null(0).to_numpy()
            )
            ids = token_lists.flatten().fill_null(NO_PIECE).to_numpy()
            for start, stop in iter_batch_ranges(offsets, _BATCH_BYTES):
                texts = model.decode(
                    ids[offsets[start] : offsets[stop]],
                    offsets[start : stop + 1] - offsets[start],
                )
                yield texts.to_arrow().cast(pa.binary())

    decoded = F.arrow_udf(decode, "binary")(tokens_col)
    return df.withColumn(text_col, F.make_valid_utf8(decoded.cast("string")))
