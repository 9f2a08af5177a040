"""Zstandard seekable format I/O: independent frames followed by a skippable seek table.

Any Zstandard tool can decompress the whole file. The seek table stores frame sizes, which allows
random access to individual frames.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from planwright.llm.arrays import lengths_to_offsets

# Magic numbers and little-endian struct formats for the frame header, seek table entry and footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HEADER, ENTRY, FOOTER = "<II", "<II", "<IBI"
CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. Records never span frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the decompressed frame."""
        position = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            FOOTER, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        compressed_size = self._stream.write(self._compressor.compress(self._pending))
        self._entries.append(struct.pack(ENTRY, compressed_size, len(self._pending)))
        self._pending.clear()


class SeekableReader:
    """Reads individual frames using the seek table. Corrupt frames fail checksum validation."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = stream.size() - struct.calcsize(FOOTER)
        footer = stream.read_at(struct.calcsize(FOOTER), max(table_end, 0))
        if table_end < 0 or struct.unpack(FOOTER, footer)[2] != SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        n_frames, flags, _ = struct.unpack(FOOTER, footer)
        n_fields = 3 if flags & CHECKSUM_FLAG else 2
        seek_table = stream.read_at(
            4 * n_fields * n_frames, table_end - 4 * n_fields * n_frames
        )
        self._offsets = lengths_to_offsets(
            np.frombuffer(seek_table, "<u4")[::n_fields]
        ).tolist()

    def frame(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._stream.read_at(end - start, start))
