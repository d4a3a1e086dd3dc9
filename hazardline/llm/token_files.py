"""Read and write a corpus as flat files of token ids that can be memory-mapped for training.

Each task writes one part, covering a range of document ids, as three headerless little-endian arrays:

- ``<name>.ids``: the token ids of all documents in the part; uint16 if all ids fit, otherwise uint32
- ``<name>.offsets``: the uint64 start offset of each document in the part, followed by the end offset of the last one
- ``<name>.docs``: the int64 ``doc_id`` of each document

The Parquet table ``parts`` is the manifest. Its ``token_base`` and ``document_base`` columns are cumulative counts over
all preceding parts, giving each part's global offset in the corpus. The manifest is written last and every task attempt
uses unique file names, so partial files left by a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardline.llm.arrays import to_binary_array, chunk_by_size, chunk_by_text_size
from hazardline.llm.corpus import select_texts_by_id
from hazardline.llm.tokenization import ID_TYPE, Encoder
from hazardline.sources import files

_PART_SCHEMA = (
    "name string, id_type string, first_doc_id long, n_documents long, n_tokens long"
)
_PORTION_BYTES = 4 << 20
_CHUNK_TOKENS = 1 << 20


class TokenPart:
    """Reader for one part, given the folder URI and the part's manifest entry.

    ``part[i]`` returns the token ids of the i-th document. Local and mounted files are memory-mapped; other file
    systems use range reads.
    """

    def __init__(self, folder: str, name: str, id_type: str):
        fs, path = FileSystem.from_uri(folder)
        open_file = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )
        self.offsets = np.frombuffer(
            open_file(f"{path}/{name}.offsets").read_buffer(), "<u8"
        )
        self.doc_ids = np.frombuffer(
            open_file(f"{path}/{name}.docs").read_buffer(), "<i8"
        )
        self._ids = open_file(f"{path}/{name}.ids")
        self._id_type = np.dtype(id_type)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        index = range(len(self))[index]
        return self.tokens(self.offsets[index], self.offsets[index + 1])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the part's token ids in ``[start, stop)``. The range may span documents."""
        self._ids.seek(int(start) * self._id_type.itemsize)
        return np.frombuffer(
            self._ids.read_buffer(int(stop - start) * self._id_type.itemsize),
            self._id_type,
        )


def write_token_files(
    docs_df: DataFrame, folder: str, encoder: Encoder, end_id: int
) -> None:
    """Tokenize documents and write them to a shared folder in ascending ``doc_id`` order, each followed by ``end_id``.

    A null or empty text is stored as just ``end_id``. Fails if the folder already contains a corpus.
    """
    id_type = "<u2" if max(encoder.id_count - 1, end_id) < 1 << 16 else "<u4"
    texts_df = select_texts_by_id(docs_df).withColumn("text", F.make_valid_utf8("text"))
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    spark = docs_df.sparkSession
    write_part = partial(
        _write_part, _resolve_uri(spark, folder), encoder.shared(spark), end_id, id_type
    )
    # An unpartitioned window is safe here because there is only one row per task.
    cumulative_window = Window.orderBy("first_doc_id")
    sorted_df.mapInArrow(write_part, _PART_SCHEMA).select(
        "*",
        (F.sum("n_documents").over(cumulative_window) - F.col("n_documents")).alias(
            "document_base"
        ),
        (F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")).alias(
            "token_base"
        ),
    ).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids`` as packed uint32."""
    parts_df = spark.read.parquet(f"{folder}/parts")
    return parts_df.repartitionByRange(
        max(parts_df.count(), 1), "first_doc_id"
    ).mapInArrow(
        partial(_read_parts, _resolve_uri(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI so that tasks resolve it to the same location as Spark."""
    fs, path = files.get_fs_and_path(spark, folder)
    return quote(
        fs.makeQualified(path).toString().replace("s3a://", "s3://", 1), safe="/:@"
    )


def _write_part(
    folder: str,
    encoder: Encoder,
    end_id: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
    metadata = {
        "name": name,
        "id_type": id_type,
        "first_doc_id": None,
        "n_documents": 0,
        "n_tokens": 0,
    }
    with ExitStack() as stack:
        for docs in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_by_text_size(batch["text"], _PORTION_BYTES)
        ):
            if not metadata["n_documents"]:
                fs.create_dir(path)
                id_file, offset_file, doc_file = (
                    stack.enter_context(
                        fs.open_output_stream(f"{path}/{name}.{extension}")
                    )
                    for extension in ("ids", "offsets", "docs")
                )
                offset_file.write(np.zeros(1, "<u8"))
                metadata["first_doc_id"] = docs["doc_id"][0].as_py()
            ids, offsets = encoder.encode(docs["text"], end_id)
            id_file.write(ids.astype(id_type))
            offset_file.write((metadata["n_tokens"] + offsets[1:]).astype("<u8"))
            doc_file.write(docs["doc_id"].to_numpy().astype("<i8"))
            metadata["n_documents"] += len(docs)
            metadata["n_tokens"] += len(ids)
    if metadata["n_documents"]:
        yield pa.RecordBatch.from_pylist([metadata])


def _read_parts(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for metadata in (row for batch in batches for row in batch.to_pylist()):
        part = TokenPart(folder, metadata["name"], metadata["id_type"])
        offsets = part.offsets.astype(np.int64)
        for chunk in chunk_by_size(np.diff(offsets), _CHUNK_TOKENS):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            ids = part.tokens(chunk_offsets[0], chunk_offsets[-1]).astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": part.doc_ids[chunk],
                    "start": metadata["token_base"] + chunk_offsets[:-1],
                    "n_tokens": np.diff(chunk_offsets),
                    "ids": to_binary_array(ids, chunk_offsets - chunk_offsets[0]),
                }
            )
