"""A random-access file format for token ids bit-packed at a fixed width.

All numbers are little-endian. A file contains, in order:

- the data blocks, each with ``block_ids`` ids except the last, packed LSB first and padded to a multiple of 64 ids;
- each block's byte offset, then the end offset of the last block, as 64-bit integers;
- each document's token offset, then the end offset of the last document, as 64-bit integers;
- each document's id as a 64-bit integer, then a null mask with one byte per document (1 if the id is null);
- the trailer: bit width, ``block_ids``, block count, document count and magic bytes.
"""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from wearcast.llm.arrays import lengths_to_offsets

_MAGIC = b"WCTOKEN1"
_TRAILER = struct.Struct("<IIQQ8s")
# A group of this many ids is aligned to 64-bit words at any bit width.
_LANES = 64


def bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to store any id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ``ids`` using ``bits`` bits each. Raises ``ValueError`` if an id does not fit."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"Id {ids.max()} does not fit in {bits} bits")
    lanes = (
        np.pad(ids, (0, -len(ids) % _LANES))
        .reshape(-1, _LANES)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * bits, 64)
        words[word_index] |= lane << shift
        if shift + bits > 64:
            words[word_index + 1] |= lane >> (64 - shift)
    return words.T.tobytes()


def unpack_bits(data: bytes, bits: int) -> np.ndarray:
    """Unpack the ids in ``data``, including padding."""
    words = np.frombuffer(data, "<u8").reshape(-1, bits)
    word_indices, shifts = np.divmod(
        np.arange(_LANES, dtype=np.uint64) * np.uint64(bits), np.uint64(64)
    )
    lanes = words.take(word_indices.astype(np.intp), axis=1) >> shifts
    spans_words = shifts + bits > 64
    lanes[:, spans_words] |= words[:, word_indices[spans_words] + 1] << (
        64 - shifts[spans_words]
    )
    return (lanes & (2**bits - 1)).astype("<u4").ravel()


def write_file(
    stream: pa.NativeFile,
    batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    bits: int,
    block_ids: int,
) -> tuple[int, int]:
    """Write batches of (document ids, token ids, offsets) and return the document and token counts."""
    if block_ids % _LANES:
        raise ValueError(f"A block must hold a multiple of {_LANES} ids")
    block_sizes = []
    lengths = [np.empty(0, np.int64)]
    doc_ids = []
    buffer = np.empty(0, np.uint32)
    for batch_doc_ids, token_ids, offsets in batches:
        doc_ids.append(batch_doc_ids)
        lengths.append(np.diff(offsets))
        buffer = np.concatenate([buffer, token_ids])
        while len(buffer) >= block_ids:
            block_sizes.append(stream.write(pack_bits(buffer[:block_ids], bits)))
            buffer = buffer[block_ids:]
    if len(buffer):
        block_sizes.append(stream.write(pack_bits(buffer, bits)))
    all_doc_ids = pa.chunked_array(doc_ids, pa.int64())
    doc_offsets = lengths_to_offsets(np.concatenate(lengths))
    for section in (
        lengths_to_offsets(block_sizes),
        doc_offsets,
        all_doc_ids.fill_null(0).to_numpy(),
    ):
        stream.write(section.astype("<i8").tobytes())
    stream.write(all_doc_ids.is_null().to_numpy().tobytes())
    stream.write(
        _TRAILER.pack(bits, block_ids, len(block_sizes), len(all_doc_ids), _MAGIC)
    )
    return len(all_doc_ids), int(doc_offsets[-1])


class TokenFile:
    """A token file reader that loads the index up front and reads data blocks on demand."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        trailer_offset = stream.size() - _TRAILER.size
        trailer = stream.read_at(_TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("Not a complete token file")
        self.bits, self._block_ids, n_blocks, n_documents, _ = _TRAILER.unpack(trailer)
        n_entries = n_blocks + 1 + n_documents + 1 + n_documents
        index = stream.read_at(
            8 * n_entries + n_documents, trailer_offset - 8 * n_entries - n_documents
        )
        entries = np.frombuffer(index, "<i8", n_entries)
        self._block_offsets, self.bounds, doc_ids = np.split(
            entries, [n_blocks + 1, n_entries - n_documents]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index[8 * n_entries :], bool)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"The file has no ids {start} to {stop}")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        begin, end = self._block_offsets[[start_block, stop_block]]
        n_skipped = start_block * self._block_ids
        return unpack_bits(self._stream.read_at(end - begin, begin), self.bits)[
            start - n_skipped : stop - n_skipped
        ]

    def document(self, index: int) -> np.ndarray:
        """Read the token ids of the document at the zero-based ``index`` in this file."""
        return self.ids(self.bounds[index], self.bounds[index + 1])
