"""BPE encoding and decoding, with cached token ids for repeated passages.

Content-defined chunking with a rolling hash gives a passage the same chunks wherever it occurs. The most frequent
chunks are encoded once per job, and the rest once per block of texts. A chunk boundary may fall inside a token, so a
growing window around each boundary is re-encoded until the old and new pieces (pre-tokens) match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlearn.llm.fitting import select_most_frequent
from eventlearn.llm.pieces import PreTokenizer
from eventlearn.llm.ragged import Ragged, sizes_to_offsets
from eventlearn.llm.tasks import map_blocks, to_struct_array, text_blocks
from eventlearn.llm.vocabulary import Vocabulary
from eventlearn.llm.words import hash_spans, mix64
from eventlearn.operators.sharing import share
from eventlearn.sources.folders import Scratch, scratch_scope

_BLOCK_BYTES = 1 << 21
_MIN_CHUNK_BYTES = 32

# Vectorized merging takes one step per byte of the longest piece, so pieces above this size are merged individually.
_SHORT_PIECE_BYTES = 128

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


class ChunkEncoder:
    """Encodes blocks of texts. Internally, tokens are **tagged**: ``2 * id``, plus 1 if the token starts a piece."""

    def __init__(self, vocabulary: Vocabulary, chunk_bytes: int = 256):
        self._vocabulary = vocabulary
        self._chunk_bytes = chunk_bytes
        self._splitter = PreTokenizer(vocabulary.specials)
        self.remember(pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32())))

    def remember(self, chunks: pa.Array, tagged_ids: pa.Array) -> None:
        self._known_rows = {chunk: row for row, chunk in enumerate(chunks.to_pylist())}
        self._known = Ragged.of_lists(tagged_ids)

    def chunks(self, texts: Ragged) -> Ragged:
        """Split between characters where the Gear hash of the last 16 bytes is small, never inside a special token."""
        hashes = _GEAR_TABLE.take(texts.values)
        for shift in (1, 2, 4, 8):
            hashes[shift:] += hashes[:-shift] << shift
        cuts = np.flatnonzero(hashes[:-1] < (1 << 16) // self._chunk_bytes) + 1
        cuts = np.union1d(cuts[texts.values[cuts] & 0xC0 != 0x80], texts.offsets)
        starts, ends = self._splitter.special_spans(texts)
        outside_specials = np.searchsorted(starts, cuts) == np.searchsorted(
            ends, cuts, "right"
        )
        cuts = cuts[
            outside_specials
            & (
                np.diff(cuts, prepend=0)
                >= min(_MIN_CHUNK_BYTES, self._chunk_bytes // 4)
            )
        ]
        return Ragged(texts.values, np.union1d(cuts, texts.offsets))

    def encode_apart(self, texts: Ragged) -> Ragged:
        """Encode each row independently and return its tagged token ids."""
        pieces = self._splitter.split(texts)
        dict_array = pieces.spans.to_binary().dictionary_encode()
        unique_pieces = Ragged.of_texts(dict_array.dictionary)
        indices = dict_array.indices.to_numpy()
        unbatched = unique_pieces.sizes > _SHORT_PIECE_BYTES
        unbatched[indices[pieces.special]] = True
        specials = self._vocabulary.specials
        merge = self._vocabulary.merge
        ids = [
            [specials[p]] if p in specials else merge(p)
            for p in dict_array.dictionary.filter(unbatched).to_pylist()
        ]
        batched_ids = self._vocabulary.merge_all(
            unique_pieces.take(np.flatnonzero(~unbatched))
        )
        ids = Ragged.interleave(
            unbatched, Ragged.of_lists(pa.array(ids, pa.list_(pa.int32()))), batched_ids
        )
        tagged_ids = ids.like(ids.values * 2)
        tagged_ids.values[tagged_ids.firsts] += 1
        tagged_ids = tagged_ids.take(indices)
        return Ragged(tagged_ids.values, tagged_ids.offsets[pieces.of_text])

    def encode(self, texts: Ragged) -> Ragged:
        parts = [
            self._encode_part(part)
            for part in self._splitter.parts(texts, _BLOCK_BYTES)
        ]
        return Ragged(
            np.concatenate([part.values for part in parts]),
            sum(part.offsets for part in parts),
        )

    def _encode_part(self, texts: Ragged) -> Ragged:
        chunks = self.chunks(texts)
        dict_array = chunks.to_binary().dictionary_encode()
        rows = np.array(
            [
                self._known_rows.get(chunk, -1)
                for chunk in dict_array.dictionary.to_pylist()
            ],
            np.int64,
        )
        uncached = self.encode_apart(
            Ragged.of_texts(dict_array.dictionary.filter(rows < 0))
        )
        draft = Ragged.interleave(
            rows < 0, uncached, self._known.take(rows[rows >= 0])
        ).take(dict_array.indices.to_numpy())
        draft = Ragged(
            draft.values, draft.offsets[np.searchsorted(chunks.offsets, texts.offsets)]
        )
        boundaries = np.setdiff1d(chunks.offsets, texts.offsets)
        tagged_ids = (
            self._repair(texts, draft, boundaries) if len(boundaries) else draft
        )
        return tagged_ids.like(tagged_ids.values >> 1)

    def _repair(self, texts: Ragged, draft: Ragged, boundaries: np.ndarray) -> Ragged:
        """Re-encode a window of the draft's pieces around each chunk boundary.

        Truncating a text can only shift the start of its last piece. A window can therefore start two pieces before
        its boundary and end once its last two pieces match the draft, which is correct from that point on.
        """
        token_offsets, byte_offsets = self._piece_starts(draft)
        text_starts = np.searchsorted(byte_offsets, texts.offsets)
        row = np.searchsorted(texts.offsets, boundaries) - 1
        boundary_idx = np.searchsorted(byte_offsets, boundaries)
        start, end = np.maximum(boundary_idx - 2, text_starts[row]), boundary_idx + 3
        while True:
            end = np.maximum.accumulate(np.minimum(end, text_starts[row + 1]))
            is_disjoint = np.append(True, start[1:] >= end[:-1])
            start, row, end = (
                start[is_disjoint],
                row[is_disjoint],
                end[np.roll(is_disjoint, -1)],
            )
            segments, windows = _split_spans_and_gaps(
                texts.values, byte_offsets[start], byte_offsets[end]
            )
            windows = segments.take(windows)
            reencoded = self.encode_apart(windows)
            _, new_offsets = self._piece_starts(reencoded)
            new_end = np.searchsorted(new_offsets, windows.offsets[1:])
            matches = [
                np.diff(new_offsets)[np.maximum(new_end - k, 0)]
                == np.diff(byte_offsets)[end - k]
                for k in (1, 2)
            ]
            converged = (end == text_starts[row + 1]) | (matches[0] & matches[1])
            if converged.all():
                break
            end = np.where(converged, end, 2 * end - start)

        segments, replaced = _split_spans_and_gaps(
            draft.values, token_offsets[start], token_offsets[end]
        )
        indices = np.arange(len(segments))
        sizes = draft.sizes
        indices[replaced] = len(segments) + np.arange(len(reencoded))
        np.add.at(sizes, row, reencoded.sizes - segments.sizes[replaced])
        return Ragged(
            Ragged.stack([segments, reencoded]).take(indices).values,
            sizes_to_offsets(sizes),
        )

    def _piece_starts(self, tagged_ids: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the token offsets and byte offsets of the pieces, each followed by the block's end offset."""
        offsets = np.append(
            np.flatnonzero((tagged_ids.values & 1).astype(bool)), len(tagged_ids.values)
        )
        return (
            offsets,
            sizes_to_offsets(
                self._vocabulary.tokens.sizes.take(tagged_ids.values >> 1)
            )[offsets],
        )

    def decode(self, ids: Ragged) -> pa.Array:
        valid_ids = ids.where(
            (ids.values >= 0) & (ids.values < len(self._vocabulary.tokens))
        )
        token_bytes = self._vocabulary.tokens.take(
            valid_ids.values.astype(np.int32, copy=False)
        )
        texts = Ragged(
            token_bytes.values, token_bytes.offsets[valid_ids.offsets]
        ).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )


def _split_spans_and_gaps(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Split ``values`` into ordered spans and surrounding gaps. Return the segments and the indices of the spans."""
    offsets = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(values)]]
    )
    return Ragged(values, offsets), 2 * np.arange(len(starts)) + 1


class BpeCodec:
    """Encodes and decodes text exactly like the ``tokenizers`` library, without adding or skipping special tokens.

    The constructor counts the chunks in ``corpus``, encodes the most frequent (up to ``shared_bytes`` of text) and
    broadcasts them as a cache. The cache only affects performance, so text outside the corpus is encoded correctly too.
    """

    def __init__(
        self,
        corpus: DataFrame,
        vocabulary: Vocabulary,
        *,
        text_col: str = "text",
        chunk_bytes: int = 256,
        shared_bytes: int = 8 << 20,
    ):
        spark = corpus.sparkSession
        encoder = ChunkEncoder(vocabulary, chunk_bytes)
        texts = corpus.select(F.make_valid_utf8(text_col))
        base_encoder = share(spark, encoder)

        def hash_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[Ragged, np.ndarray]]:
            for block in text_blocks(batches):
                chunks = base_encoder.value.chunks(block)
                yield chunks, hash_spans(
                    chunks.values, chunks.offsets[:-1], chunks.sizes
                )[0].view(np.int64)

        def get_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"key": keys, "size": chunks.sizes})
                for chunks, keys in hash_chunks(batches)
            )

        counts = (
            texts.mapInArrow(get_metadata, "key long, size long")
            .groupBy("key", "size")
            .count()
            .where("count > 1")
        )
        with scratch_scope():
            top_keys = select_most_frequent(
                Scratch(spark).save(counts), "count", shared_bytes, cost="size"
            )["key"].to_numpy()

        def extract_top_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending_keys = set(top_keys.tolist())
            for chunks, keys in hash_chunks(batches):
                row_by_key = {
                    key: row
                    for row, key in enumerate(keys.tolist())
                    if key in pending_keys
                }
                pending_keys.difference_update(row_by_key)
                rows = pa.array(row_by_key.values(), pa.int64())
                yield pa.record_batch(
                    {"chunk": chunks.to_binary().take(rows).cast(pa.binary())}
                )

        def encode_chunks(chunks: pa.Array) -> pa.Array:
            return base_encoder.value.encode_apart(Ragged.of_texts(chunks)).to_lists()

        if len(top_keys):
            chunks = texts.mapInArrow(extract_top_chunks, "chunk binary").distinct()
            cache = chunks.select(
                "chunk", map_blocks("chunk", encode_chunks, "array<int>", _BLOCK_BYTES)
            ).toArrow()
            encoder.remember(*(column.combine_chunks() for column in cache.columns))
        base_encoder.destroy()
        self.n_shared_chunks = len(top_keys)
        self._encoder = share(spark, encoder)

    def encode(self, text: Column | str) -> Column:
        """Encode a full text as token ids. Null and empty texts yield no ids; invalid UTF-8 bytes become U+FFFD."""
        encoder = self._encoder

        def encode_block(texts: pa.Array) -> pa.Array:
            return encoder.value.encode(Ragged.of_texts(texts)).to_lists()

        return map_blocks(
            F.make_valid_utf8(text), encode_block, "array<int>", _BLOCK_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text.

        A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        encoder = self._encoder
        return map_blocks(
            ids,
            lambda id_lists: encoder.value.decode(Ragged.of_lists(id_lists)),
            "string",
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode a text in a single Python worker pass, returning a struct of ``ids`` and ``decoded``."""
        encoder = self._encoder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value.encode(Ragged.of_texts(texts))
            return to_struct_array(
                ids=ids.to_lists(), decoded=encoder.value.decode(ids)
            )

        return map_blocks(
            F.make_valid_utf8(text),
            encode_and_decode,
            "ids array<int>, decoded string",
            _BLOCK_BYTES,
        )
