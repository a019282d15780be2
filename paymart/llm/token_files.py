"""Token ids stored as Arrow IPC files that a trainer can memory-map.

Each row is a fixed-length sequence stored as a fixed-size list, in uncompressed record batches with a fixed row
count. Any sequence can therefore be located from its index and read zero-copy.

| Column           | Description                                                                    |
| `input_ids`      | Token ids: 16-bit if the vocabulary fits, otherwise 32-bit                     |
| `attention_mask` | One bit per token; false only for the padding in a file's last sequence        |
| `documents`      | Id, file offset and length of each document that starts in this sequence       |

A folder's `manifest` table lists its files in order. It is written last and includes only files from successful
tasks, so orphaned files from a lost executor are never read.
"""

import uuid
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.columns import quoted_col, sanitized_text
from paymart.llm.encoders import CachingWordEncoder, packed_ids
from paymart.llm.workers import ship_package, iter_text_slices
from paymart.operators.frames import shuffle_partitions
from paymart.operators.ordered import ordered_scan
from paymart.sources import files
from paymart.sources.scratch import materialize, scratch_scope

_DOCUMENT_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())]
)
_WRITE_RESULT_SCHEMA = (
    "part int, file string, n_documents bigint, n_tokens bigint, n_sequences bigint"
)


@dataclass(frozen=True)
class SequenceLayout:
    """Sequence packing settings. `end_id` terminates each document and also pads the last sequence of a file."""

    end_id: int
    sequence_length: int = 2048
    batch_sequences: int = 256

    def __post_init__(self) -> None:
        if self.end_id < 0 or self.sequence_length < 1 or self.batch_sequences < 1:
            raise ValueError(f"{self} has a negative id or an empty dimension")


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: CachingWordEncoder,
    layout: SequenceLayout,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize all documents, write them in ascending order of their integer document id, and return the manifest.

    The texts are range-partitioned in a single shuffle, and each task streams its partition into one file. `path`
    must be a folder that is shared by all executors and contains no completed output.

    A null or empty text produces only the end id, and a long text spans as many sequences as it needs. Null ids
    sort first, and ties on id are broken by a hash of the text. Duplicate rows are all written, and a heavily
    skewed id can span several files. Other columns are ignored. An empty input produces an empty manifest and no
    token files.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, path)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    ship_package(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    id_type = (
        np.uint16
        if max(encoder.vocabulary_size - 1, layout.end_id) < 1 << 16
        else np.uint32
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
        file_system, location = _resolve_filesystem(folder)
        file_system.create_dir(location)
        with file_system.open_output_stream(f"{location}/{file_name}") as sink:
            writer = _SequenceWriter(sink, layout, id_type)
            for batch in chain([first_batch], batches):
                for chunk in iter_text_slices(batch["text"]):
                    writer.add(
                        batch["doc_id"][chunk],
                        broadcast_encoder.value.encode_texts(batch["text"][chunk]),
                    )
            counts = writer.finish()
        yield pa.RecordBatch.from_pylist(
            [{"part": np.int32(partition_id), "file": file_name, **counts}]
        )

    texts = docs.select(
        quoted_col(id_column).cast("bigint").alias("doc_id"),
        sanitized_text(text_column).alias("text"),
    )
    partitioned = _range_partition(texts)
    with scratch_scope(spark):
        file_stats = materialize(
            partitioned.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
        )
        totals = ordered_scan(
            file_stats,
            [],
            ["part"],
            running_sum={"tokens": "n_tokens", "sequences": "n_sequences"},
        )
        totals.select(
            *file_stats.columns,
            (F.col("tokens") - F.col("n_tokens")).alias("first_token"),
            (F.col("sequences") - F.col("n_sequences")).alias("first_sequence"),
        ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file with its name, its counts, and the global offsets of its first token and sequence."""
    return spark.read.parquet(f"{path}/manifest")


def read_documents(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read a folder of token files as `doc_id`, `start` (global token offset) and `ids` (including the end id).

    `ids` is an array, or a binary of little-endian 32-bit integers if `packed` is set.
    """
    ship_package(spark)
    folder = files.qualify_path(spark, path)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{folder}/{entry['file']}") as file:
                for docs in file.documents(entry["first_token"]):
                    yield (
                        docs.set_column(2, "ids", packed_ids(docs["ids"]))
                        if packed
                        else docs
                    )

    manifest = read_manifest(spark, folder).repartitionById(
        shuffle_partitions(spark), F.col("part")
    )
    return manifest.mapInArrow(
        read_files,
        f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}",
    )


class TokenFile:
    """Random-access reader for one token file. Local files are memory-mapped; others are read one batch at a time."""

    def __init__(self, path: str) -> None:
        file_system, location = _resolve_filesystem(path)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(location)
            if is_local
            else file_system.open_input_file(location)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_sequences = int(self._reader.schema.metadata[b"batch_sequences"])
        self.sequence_length = self._reader.schema.field("input_ids").type.list_size

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        full_batches = self._reader.num_record_batches - 1
        return full_batches * self._batch_sequences + len(
            self._reader.get_batch(full_batches)
        )

    def sequence(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of a sequence as zero-copy views."""
        batch_index, row = divmod(index, self._batch_sequences)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of the file's documents in order, with start positions offset by `first_token`."""
        for batch_index in range(self._reader.num_record_batches):
            doc_ids, offsets, lengths = (
                self._reader.get_batch(batch_index)["documents"].flatten().flatten()
            )
            if len(doc_ids):
                bounds = np.append(
                    offsets.to_numpy(), offsets[-1].as_py() + lengths[-1].as_py()
                )
                ids = pa.ListArray.from_arrays(
                    pa.array(bounds - bounds[0], pa.int32()),
                    self._span(*bounds[[0, -1]]),
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": pc.add(offsets, first_token),
                        "ids": ids,
                    }
                )

    def _span(self, start: int, stop: int) -> np.ndarray:
        batch_tokens = self._batch_sequences * self.sequence_length
        chunks = []
        for batch_index in range(start // batch_tokens, (stop - 1) // batch_tokens + 1):
            ids = self._reader.get_batch(batch_index)["input_ids"].flatten().to_numpy()
            chunks.append(
                ids[
                    max(start - batch_index * batch_tokens, 0) : stop
                    - batch_index * batch_tokens
                ]
            )
        return np.concatenate(chunks).astype(np.int32)


class _SequenceWriter:
    """Packs a stream of documents into fixed-length sequences, buffering only the incomplete record batch."""

    def __init__(
        self, sink: pa.NativeFile, layout: SequenceLayout, id_type: type
    ) -> None:
        columns = {
            "input_ids": pa.list_(pa.from_numpy_dtype(id_type), layout.sequence_length),
            "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
            "documents": pa.list_(_DOCUMENT_TYPE),
        }
        metadata = {
            "batch_sequences": str(layout.batch_sequences),
            "end_id": str(layout.end_id),
        }
        self._schema = pa.schema(columns, metadata)
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._layout = layout
        self._held_ids = np.empty(0, id_type)
        self._held_documents: deque[tuple[int | None, int, int]] = deque()
        self._counts = {"n_documents": 0, "n_tokens": 0, "n_sequences": 0}

    def add(self, doc_ids: pa.Array, encoded: pa.ListArray) -> None:
        """Append documents, each followed by the end id."""
        lengths = pc.list_value_length(encoded).to_numpy()
        for doc_id, length in zip(
            doc_ids.to_pylist(), (lengths + 1).tolist(), strict=True
        ):
            self._held_documents.append((doc_id, self._counts["n_tokens"], length))
            self._counts["n_tokens"] += length
        self._counts["n_documents"] += len(doc_ids)

        ids = encoded.flatten().to_numpy().astype(self._held_ids.dtype)
        self._held_ids = np.append(
            self._held_ids, np.insert(ids, np.cumsum(lengths), self._layout.end_id)
        )
        batch_tokens = self._layout.batch_sequences * self._layout.sequence_length
        while len(self._held_ids) >= batch_tokens:
            self._write_batch(batch_tokens)

    def finish(self) -> dict[str, int]:
        """Flush the buffer, write the file footer, and return the document, token and sequence counts."""
        if len(self._held_ids):
            self._write_batch(len(self._held_ids))
        self._writer.close()
        return self._counts

    def _write_batch(self, n_tokens: int) -> None:
        seq_len = self._layout.sequence_length
        ids = np.pad(
            self._held_ids[:n_tokens],
            (0, -n_tokens % seq_len),
            constant_values=self._layout.end_id,
        )
        self._held_ids = self._held_ids[n_tokens:]
        seq_docs = []
        for _ in range(len(ids) // seq_len):
            self._counts["n_sequences"] += 1
            seq_docs.append([])
            while (
                self._held_documents
                and self._held_documents[0][1] < self._counts["n_sequences"] * seq_len
            ):
                seq_docs[-1].append(self._held_documents.popleft())
        lists = [
            pa.FixedSizeListArray.from_arrays(values, seq_len)
            for values in (ids, np.arange(len(ids)) < n_tokens)
        ]
        self._writer.write_batch(
            pa.record_batch(
                [*lists, pa.array(seq_docs, pa.list_(_DOCUMENT_TYPE))], self._schema
            )
        )


def _range_partition(texts: DataFrame) -> DataFrame:
    """Range-partition the rows evenly and sort them, using numeric keys so that no text is sampled for the bounds.

    The source partition id spreads duplicate rows, which the hash alone would send to the same partition.
    """
    tiebreakers = {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    partitioned = texts.withColumns(tiebreakers).repartitionByRange(
        "doc_id", *tiebreakers
    )
    return partitioned.sortWithinPartitions("doc_id", "text_hash").drop(*tiebreakers)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop path, which is URI-like but not percent-encoded."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(
            quote(path.replace("s3a://", "s3://"), safe=":/@")
        )
    return fs.LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")
