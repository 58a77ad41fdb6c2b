"""Shuffle-free column expressions for SentencePiece encoding, n-best segmentation and decoding.

A segmentation's score is the sum of its pieces' scores in the model. For a unigram model, the best
segmentation matches SentencePiece's own output. A BPE model scores pieces by merge rank, so the
best segmentation favours early merges; it uses the same ids and decodes to the same text, but may
differ from greedy merging.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, concat, get, reverse, size
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.batches import iter_text_slices
from tillhouse.llm.piece_lattice import Vocabulary, best_segmentations

# Text per lattice, large enough that most words are repeats. Memory use is about 50 times this size.
_LATTICE_BYTES = 1 << 20
_DECODE_BATCH_ROWS = 256

_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct(
    [("at", pa.int32()), ("removed", pa.int32()), ("ids", _IDS_TYPE)]
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT_TYPE))])
)
_ENCODING_TYPE = pa.struct(
    [
        ("ids", _IDS_TYPE),
        ("score", pa.float64()),
        ("alternatives", _ALTERNATIVES_TYPE),
        ("exact", pa.bool_()),
    ]
)


class SentencePieceTokenizer:
    """Tokenizer that loads a SentencePiece model on the driver and broadcasts it to executors."""

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        self._model = spark.sparkContext.broadcast(Path(model_path).read_bytes())

    def encode(self, text: Column, n_best: int = 1) -> Column:
        """Encode text as a struct of the best ``ids``, their ``score``, ``alternatives`` and ``exact``.

        ``alternatives`` holds up to ``n_best`` - 1 next-best segmentations, best first. Each has a
        score and a short list of edits relative to ``ids``, which ``get_segmentation_ids`` applies.
        ``exact`` indicates whether the ids decode back to the original text. Ties are broken in
        favour of the longer last piece. Out-of-vocabulary characters use byte fallback, as does a
        literal U+2581, which would otherwise decode as a space. Null or empty text has no ids and
        a score of 0.
        """
        if n_best < 1:
            raise ValueError("n_best must be at least 1")
        model = self._model

        @arrow_udf(from_arrow_type(_ENCODING_TYPE))
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary(model.value)
            for texts in iter_text_slices(batches, _LATTICE_BYTES):
                ids, scores, alternatives = best_segmentations(
                    texts, vocabulary, n_best
                )
                is_lossless = pc.equal(vocabulary.decode(ids), texts.fill_null(""))
                fields = [
                    ids,
                    pa.array(scores),
                    pa.array(alternatives, _ALTERNATIVES_TYPE),
                    is_lossless,
                ]
                yield pa.StructArray.from_arrays(fields, fields=list(_ENCODING_TYPE))

        return encode_pieces(text)

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text. A null array decodes to null.

        Control ids are skipped, null or out-of-vocabulary ids decode to the model's unknown marker,
        and invalid UTF-8 bytes decode to U+FFFD.
        """
        model = self._model

        @arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary(model.value)
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                    yield vocabulary.decode(batch[start : start + _DECODE_BATCH_ROWS])

        return decode_pieces(ids)


def get_segmentation_ids(encoding: Column, rank: int) -> Column:
    """Return the token ids of the segmentation at zero-based ``rank``, or null if there is none."""
    if rank == 0:
        return encoding["ids"]

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["at"] + edit["removed"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["at"]), edit["ids"], suffix)

    edits = get(encoding["alternatives"], rank - 1)["edits"]
    return aggregate(reverse(edits), encoding["ids"], apply_edit)
