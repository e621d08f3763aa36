"""Store a corpus as one stream of token ids, in files of patched frame-of-reference blocks.

File layout (little-endian): the blocks (see :mod:`layerflow.llm.pfor`); each block's offset plus
the end offset (8 bytes each); each document's id (8), null flag (1) and token count (8); and a
trailer with the block count (8), document count (8) and magic bytes ``LFPFOR01``.
The block and document indexes allow random access without decoding the preceding data.
"""

import struct
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layerflow.errors import DataError
from layerflow.functions.columns import column
from layerflow.llm import arrays, pfor, shard_files
from layerflow.llm.ranges import IdRanges
from layerflow.llm.word_cache import ID, TextEncoder, read_tokenizer, make_text_encoder
from layerflow.llm.workers import Batches, as_bytes, slice_by_size, slice_by_text_bytes

_MAGIC = b"LFPFOR01"
_TRAILER = struct.Struct("<QQ8s")
_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")])

_TEXT_BYTES_PER_CALL = 2**10
_TOKENS_PER_READ = 2**18


def _batch_encode(tokenizer: Tokenizer, texts: Sequence[bytes]) -> list[bytes]:
    """Tokenize small texts in batches on a single thread, then split the token ids by text."""
    packed_ids = []
    for chunk in slice_by_size(
        np.fromiter(map(len, texts), np.int64, len(texts)), _TEXT_BYTES_PER_CALL
    ):
        strings = [text.decode(errors="replace") for text in texts[chunk]]
        encoded = tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        id_bytes = np.array(encoded.ids, ID).tobytes()
        offsets = (
            np.searchsorted(encoded.word_ids, np.arange(len(strings) + 1)) * ID.itemsize
        )
        packed_ids += [id_bytes[start:end] for start, end in pairwise(offsets.tolist())]
    return packed_ids


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    """Return an encoder, cached per Python worker so its word cache is reused across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    max_token_id = max(tokenizer.get_vocab().values())
    return make_text_encoder(
        partial(_batch_encode, tokenizer), added_tokens, max_token_id
    )


class TokenFileWriter:
    """Flushes blocks as they fill. Only the indexes, about 2% of the file, stay in memory."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.empty(0, ID)
        self._block_sizes = array("q")
        self._documents: list[np.ndarray] = []

    def _write_blocks(self, tokens: np.ndarray) -> None:
        if len(tokens):
            data, sizes = pfor.encode(tokens, self._percentile)
            self._stream.write(data)
            self._block_sizes.extend(sizes.tolist())

    def add(
        self, doc_ids: pa.Array, token_counts: np.ndarray, tokens: np.ndarray
    ) -> None:
        documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        documents["id"], documents["id_is_null"] = (
            doc_ids.fill_null(0),
            doc_ids.is_null(),
        )
        documents["n_tokens"] = token_counts
        self._documents.append(documents)
        tokens = np.concatenate([self._waiting, tokens])
        full_blocks, self._waiting = np.split(
            tokens, [len(tokens) - len(tokens) % pfor.BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> dict:
        """Write the last block, indexes and trailer; return the document, token and byte counts."""
        self._write_blocks(self._waiting)
        documents = np.concatenate(self._documents)
        self._stream.write(
            arrays.sizes_to_offsets(self._block_sizes).astype(_OFFSET_DTYPE).tobytes()
        )
        self._stream.write(documents.tobytes())
        self._stream.write(
            _TRAILER.pack(len(self._block_sizes), len(documents), _MAGIC)
        )
        n_tokens = int(documents["n_tokens"].sum())
        return {
            "documents": len(documents),
            "tokens": n_tokens,
            "bytes": self._stream.tell(),
        }


class TokenFile:
    """Random-access reader for an open token file, suitable for a training loop."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_start = file.size() - _TRAILER.size
        if trailer_start < 0 or not (
            trailer := file.read_at(_TRAILER.size, trailer_start)
        ).endswith(_MAGIC):
            raise DataError("not a whole token file")
        n_blocks, n_documents, _ = _TRAILER.unpack(trailer)
        doc_index_start = trailer_start - n_documents * _DOCUMENT_DTYPE.itemsize
        block_index_start = doc_index_start - (n_blocks + 1) * _OFFSET_DTYPE.itemsize
        self._block_starts = self._read(
            block_index_start, doc_index_start, _OFFSET_DTYPE
        )
        self.documents = self._read(doc_index_start, trailer_start, _DOCUMENT_DTYPE)

    def _read(self, start: int, end: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(self._file.read_at(end - start, start), dtype)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return this file's token ids at positions ``[start, end)``. Requires ``end > start``."""
        first_block, skip = divmod(start, pfor.BLOCK_SIZE)
        offsets = self._block_starts[first_block : (end - 1) // pfor.BLOCK_SIZE + 2]
        data = self._read(int(offsets[0]), int(offsets[-1]), np.uint8)
        return pfor.decode(data, offsets[:-1] - offsets[0])[skip : skip + end - start]


def _write_range(
    folder: str, definition: str, end_id: int, percentile: float, batches: Batches
) -> Iterator[dict]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"tokens-{first_batch['range'][0].as_py():07d}.pfor"
    encode = _get_encoder(definition)
    with shard_files.new_file(f"{folder}/{file_name}") as stream:
        writer = TokenFileWriter(stream, percentile)
        for batch in chain([first_batch], batches):
            texts = as_bytes(batch["text"])
            for chunk in slice_by_text_bytes(texts):
                encoded = encode(texts[chunk])
                offsets, tokens = (
                    encoded.offsets.to_numpy(),
                    encoded.values.to_numpy().astype(ID),
                )
                tokens_with_eos = np.insert(tokens, offsets[1:], end_id)
                writer.add(batch["id"][chunk], np.diff(offsets) + 1, tokens_with_eos)
        stats = writer.finish()
    yield {"file": file_name, **stats}


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    files: int | None = None,
    percentile: float = 90.0,
) -> list[dict]:
    """Tokenize whole texts, append ``end_id`` to each, and write them by ascending integer id.

    The texts are shuffled once, into at most ``files`` id ranges (by default one per shuffle
    partition). Returns the manifest. A null or empty text produces only ``end_id``. Null ids sort
    first, rows with equal ids are ordered by text, and duplicate rows are preserved. Other
    columns are ignored, and empty input gives an empty manifest.
    """
    folder = shard_files.prepare_output_folder(docs.sparkSession, folder)
    texts_df = docs.select(
        column(id_column).cast("long").alias("id"),
        column(text_column).cast("string").alias("text"),
    )
    doc_id = F.col("id")
    sorted_df = (
        IdRanges.of(texts_df, doc_id, files)
        .deal(texts_df, doc_id)
        .sortWithinPartitions("id", "text")
    )
    writer = partial(
        _write_range, folder, read_tokenizer(tokenizer_path), end_id, percentile
    )
    return shard_files.write(sorted_df, folder, writer)


def _read_file(entry: dict) -> Batches:
    with shard_files.open_input_file(entry["path"]) as input_file:
        token_file = TokenFile(input_file)
        doc_offsets = arrays.sizes_to_offsets(token_file.documents["n_tokens"])
        for chunk in slice_by_size(token_file.documents["n_tokens"], _TOKENS_PER_READ):
            documents, offsets = (
                token_file.documents[chunk],
                doc_offsets[chunk.start : chunk.stop + 1],
            )
            tokens = token_file.tokens(int(offsets[0]), int(offsets[-1])).astype(
                ID, copy=False
            )
            yield pa.record_batch(
                {
                    "id": pa.array(
                        documents["id"].copy(), mask=documents["id_is_null"].copy()
                    ),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": [
                        ids.tobytes()
                        for ids in np.split(tokens, offsets[1:-1] - offsets[0])
                    ],
                }
            )


def read_tokens(
    spark: SparkSession, folder: str, id_column: str = "doc_id"
) -> DataFrame:
    """Read each document's id, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, readable with ``numpy.frombuffer``.
    """
    entries = shard_files.read_manifest(spark, folder)
    starts = accumulate((entry["tokens"] for entry in entries), initial=0)
    entries_with_start = [
        entry | {"start": start} for entry, start in zip(entries, starts)
    ]
    schema = "id long, start long, n_tokens long, ids binary"
    return shard_files.read(
        spark, entries_with_start, _read_file, schema
    ).withColumnRenamed("id", id_column)
