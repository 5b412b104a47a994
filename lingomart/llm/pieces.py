"""SentencePiece encoding and decoding, with sampled segmentations for subword regularisation."""

import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lingomart.llm.piece_lattice import Lattice, PieceTrie

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_SAMPLE_SCHEMA = (
    "sample int, piece_ids array<int>, log_probability double, log_inclusion double, "
    "decodes_back boolean"
)


class PieceModel:
    """A SentencePiece model with byte fallback. Defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.

    The model file is read on the driver and serialised with each job. Unigram models provide their
    own log probabilities. BPE models only rank their pieces, so probabilities follow Zipf's law.
    """

    def __init__(self, path: str | None = None) -> None:
        self._proto = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        model = self.processor()
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("The model needs byte fallback to encode every text.")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(i).replace(_SPACE_MARK, " ").encode(): i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        }
        self.trie = PieceTrie(pieces, byte_ids)

        self.log_probabilities = np.array(
            [model.get_score(i) for i in range(len(model))]
        )
        if np.all(self.log_probabilities % 1 == 0):
            zipf = 1 / np.arange(1, len(pieces) + 1)
            self.log_probabilities[list(pieces.values())] = np.log(zipf / zipf.sum())
        self.log_probabilities[byte_ids] = self.log_probabilities.min()

        surfaces = {i: piece for piece, i in pieces.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(len(model))], pa.binary()
        )
        self._silent = {i for i in range(len(model)) if i not in surfaces}
        self._literal = {model.unk_id(), *byte_ids}
        self.prefix = b" " if model.normalize("a").startswith(_SPACE_MARK) else b""

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto)

    def decode(self, piece_ids: pa.ListArray) -> Iterator[bytes | None]:
        """Decode each list of ids to bytes, stripping the dummy prefix space added by encoding."""
        offsets = pc.subtract(piece_ids.offsets, piece_ids.offsets[0])
        surfaces = self._surfaces.take(piece_ids.values[piece_ids.offsets[0].as_py() :])
        surface_lists = pa.ListArray.from_arrays(
            offsets, surfaces, mask=piece_ids.is_null()
        )
        for ids, data in zip(piece_ids, pc.binary_join(surface_lists, b"").to_pylist()):
            first_id = data and next(
                i.as_py() for i in ids.values if i.as_py() not in self._silent
            )
            yield (
                data.removeprefix(self.prefix)
                if data and first_id not in self._literal
                else data
            )


def sample_segmentations(
    docs: DataFrame,
    model: PieceModel,
    n_samples: int = 3,
    alpha: float = 1.0,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    lattice_bytes: int = 2**21,
) -> DataFrame:
    """Sample ``n_samples`` segmentations of each full ``text``, without replacement.

    A segmentation's probability is proportional to the product of its pieces' probabilities, raised
    to ``alpha``. No shuffle is needed. Returns one row per sample, with the ``key`` columns and:

    - ``sample``: the 1-based position in sampling order
    - ``piece_ids``: the encoded text
    - ``log_probability``: normalised over all segmentations of the text
    - ``log_inclusion``: the log inclusion probability. Weighting each sample by its probability
      divided by its inclusion probability gives unbiased estimates of means over all segmentations
    - ``decodes_back``: whether the ids round-trip to the normalised text

    Sampling is deterministic given ``seed``, the key and the text, so retries and duplicate rows
    produce the same samples. Keys may be null, and other columns are ignored. A text with fewer
    than ``n_samples`` segmentations returns all of them; a null or empty text returns one empty
    segmentation. Empty input returns no rows.

    Each lattice covers about ``lattice_bytes`` of text. Smaller values use less memory and run
    slower, but do not change the samples.
    """
    if n_samples < 1:
        raise ValueError("n_samples must be at least 1.")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalize = model.processor().normalize
        scores = alpha * model.log_probabilities
        for chunk in chain.from_iterable(
            _split_batch(batch, lattice_bytes) for batch in batches
        ):
            normalized = map(normalize, chunk["text"].to_pylist())
            texts = [text.replace(_SPACE_MARK, " ").encode() for text in normalized]
            samples = Lattice(texts, model.trie, scores).sample(
                chunk["seed"].to_pylist(), n_samples
            )
            yield _build_sample_batch(chunk["key"], texts, samples, model)

    input_df = docs.select(
        F.struct(*key).alias("key"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 1).alias("seed"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    sampled = input_df.mapInArrow(
        encode, f"{input_df.select('key').schema.toDDL()}, {_SAMPLE_SCHEMA}"
    )
    return sampled.select("key.*", *sampled.columns[1:])


def decode_pieces(piece_ids: Column, model: PieceModel) -> Column:
    """Decode an array of ids to text. Control pieces are skipped and invalid UTF-8 becomes U+FFFD.

    Returns null if the array is null, or contains a null or an out-of-vocabulary id.
    """

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        texts = (
            data and data.decode(errors="replace") for data in model.decode(id_lists)
        )
        return pa.array(texts, pa.string())

    vocab_size = len(model.log_probabilities)
    has_invalid_id = (F.array_min(piece_ids) < 0) | (
        F.array_max(piece_ids) >= vocab_size
    )
    return decode(F.when(has_invalid_id, None).otherwise(piece_ids))


def _build_sample_batch(
    keys: pa.Array,
    texts: Sequence[bytes],
    text_samples: Iterable[list[tuple]],
    model: PieceModel,
) -> pa.RecordBatch:
    samples = [
        (i, n, *x)
        for i, row in enumerate(text_samples)
        for n, x in enumerate(row, start=1)
    ]
    text_indices, sample_numbers, ids, log_probs, log_inclusions = zip(*samples)
    piece_ids = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, ids)]), np.concatenate(ids)
    )
    originals = (texts[index].removeprefix(model.prefix) for index in text_indices)
    return pa.record_batch(
        {
            "key": keys.take(pa.array(text_indices)),
            "sample": pa.array(sample_numbers, pa.int32()),
            "piece_ids": piece_ids,
            "log_probability": pa.array(log_probs, pa.float64()),
            "log_inclusion": pa.array(log_inclusions, pa.float64()),
            "decodes_back": [
                a == b for a, b in zip(model.decode(piece_ids), originals)
            ],
        }
    )


def _split_batch(batch: pa.RecordBatch, n_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of about ``n_bytes`` of text to limit lattice size.

    Rows are never split, so a chunk can exceed the target by the length of one text.
    """
    sizes = pc.binary_length(batch["text"]).to_numpy()
    chunk_ids = sizes.cumsum() // n_bytes
    _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, counts)
