"""The Zstandard seekable format: independent frames followed by a skippable frame with a seek table of their sizes.

Any Zstandard tool can decompress the whole file. The seek table also allows random access to individual frames.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_PAIR_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


class SeekableWriter:
    """Appends frames to an open file. Call `finish` to write the seek table."""

    def __init__(self, sink: pa.NativeFile, level: int = 3):
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def write_frame(self, content: bytes) -> int:
        """Write `content` as one compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._sink.write(frame)
        self._entries.append(struct.pack(_PAIR_FORMAT, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(_PAIR_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Provides random access to an open file, reading only the seek table and the requested frames."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = max(source.size() - _FOOTER_BYTES, 0)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT,
            source.read_at(_FOOTER_BYTES, table_end).ljust(_FOOTER_BYTES),
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        entry_struct = struct.Struct("<I8x" if flags & _HAS_CHECKSUMS else "<I4x")
        seek_table = source.read_at(
            num_frames * entry_struct.size, table_end - num_frames * entry_struct.size
        )
        self._offsets = list(
            accumulate(
                (size for (size,) in entry_struct.iter_unpack(seek_table)), initial=0
            )
        )

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def read_frame(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._source.read_at(end - start, start))
