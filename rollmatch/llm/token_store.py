"""On-disk token id store, compressed per document with a shared Zstandard dictionary.

Individual documents compress poorly because the compressor has little context. A dictionary trained on
serialized id arrays provides that context while keeping each document readable with one seek. Store layout:

* `manifest.json`: the id dtype, the end-of-document id, and SHA-256 hashes of the dictionary and tokenizer;
* `dictionary.zstd`: the compression dictionary;
* `frames/`: files of Zstandard frames, one frame of little-endian ids per document, sorted by doc_id;
* `index/`: a Parquet table with each document's `doc_id`, `start` (its global token offset),
  `n_tokens`, and its frame's `file`, byte `offset` and `n_bytes`.

Each task attempt writes a unique file, and only files referenced by the index belong to the store,
so failed or retried tasks are safe. The store must be on a file system that PyArrow can open.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr, lit, xxhash64

from rollmatch.llm.arrays import to_list_array, segment_offsets
from rollmatch.llm.documents import iter_text_blocks, text_bytes
from rollmatch.llm.sampling import SampleBounds, collect_sample
from rollmatch.llm.tokenizer import ENCODING_BLOCK_BYTES, TokenEncoder
from rollmatch.sources.folders import Folder, finish_publishing, publish
from rollmatch.sources.scratch import materialize_with_cleanup
from rollmatch.sources.tables import create_small_dataframe

INDEX_FIELDS = (
    "doc_id long, start long, n_tokens long, file string, offset long, n_bytes long"
)

# Size limits for the dictionary training sample.
DICTIONARY_SAMPLE = SampleBounds(max_rows=4_000, max_bytes=8 * 2**20)

# Adjacent frames are coalesced into reads of roughly this size.
_READ_BYTES = 2**20


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: TokenEncoder,
    end_id: int,
    dictionary_bytes: int = 2**16,
    sample_bounds: SampleBounds = DICTIONARY_SAMPLE,
    level: int = 3,
) -> None:
    """Tokenize each full text, append `end_id`, and replace the store at `path` once the write completes.

    A null or empty text is stored as just `end_id`. Rows are not deduplicated. Null doc_ids sort last,
    and ties on doc_id are broken by a hash of the text. Other columns are ignored.
    Empty input produces a store with no frames. If the sample is too small to train on, the raw
    sampled ids are used as the dictionary.
    """
    spark = docs.sparkSession
    end_token = np.array([end_id], encoder.id_type)

    def encode_texts(texts: list[bytes]) -> list[np.ndarray]:
        return [np.append(ids, end_token) for ids in encoder.encode(texts)]

    texts, _ = collect_sample(docs, docs.select("doc_id", lit(0)), sample_bounds)
    dictionary = _train_dictionary(
        [ids.tobytes() for ids in encode_texts(texts)], dictionary_bytes, level
    )
    manifest = {
        "id_type": encoder.id_type.str,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(encoder.definition.encode()).hexdigest(),
    }
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    text_df = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    sorted_df = text_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

    def write_store(folder: str) -> None:
        fs, root = _resolve_file_system(folder)
        fs.create_dir(f"{root}/frames")
        with _open_output_stream(f"{folder}/dictionary.zstd") as file:
            file.write(dictionary)
        with _open_output_stream(f"{folder}/manifest.json") as file:
            file.write(json.dumps(manifest).encode())
        write_partition = partial(
            _write_frames, folder, encode_texts, dictionary, level
        )
        entries = materialize_with_cleanup(
            spark,
            lambda: sorted_df.mapInArrow(write_partition, f"{INDEX_FIELDS}, part int"),
            "frames",
        )
        _to_global_offsets(entries).write.parquet(f"{folder}/index")

    publish(spark, path, write_store)


def read_token_store(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Return `doc_id`, `start` and `ids` for the documents whose index rows satisfy `where`.

    Only matching frames are read. `ids` is an array or, with `as_bytes`, a binary value of
    little-endian uint32s. A dictionary checksum mismatch or a corrupt frame raises an error.
    """
    finish_publishing(spark, path)
    folder = Folder(spark, path).path
    manifest = json.loads(_read_bytes(f"{folder}/manifest.json"))
    dictionary = _read_bytes(f"{folder}/dictionary.zstd")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {path} is not the one that its frames were written with"
        )

    def read_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for entries in chain.from_iterable(map(_coalesce_reads, batches)):
            offsets = segment_offsets(entries["n_bytes"].to_numpy()).tolist()
            data = _read_bytes(
                f"{folder}/frames/{entries['file'][0]}",
                entries["offset"][0].as_py(),
                offsets[-1],
            )
            buffers = [
                decompressor.decompress(data[start:stop])
                for start, stop in pairwise(offsets)
            ]
            ids = [
                np.frombuffer(buffer, manifest["id_type"]).astype("<i4")
                for buffer in buffers
            ]
            if as_bytes:
                column = pa.array([doc_tokens.tobytes() for doc_tokens in ids])
            else:
                column = to_list_array(
                    np.concatenate(ids), segment_offsets(list(map(len, ids)))
                )
            yield entries.select(["doc_id", "start"]).append_column("ids", column)

    index_df = spark.read.schema(INDEX_FIELDS).parquet(f"{folder}/index")
    filtered_df = index_df if where is None else index_df.filter(where)
    # Index rows are much smaller than their frames, so Spark must not size partitions from them.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = filtered_df.repartition(
        num_partitions, "file", expr(f"offset div {_READ_BYTES}")
    )
    schema = f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
    return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
        read_frames, schema
    )


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _write_frames(
    folder: str,
    id_arrays: Callable[[list[bytes]], list[np.ndarray]],
    dictionary: bytes,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition's frame file and yield its index rows, with `start` relative to that file."""
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.zst"
    tokens_written = 0
    bytes_written = 0
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True
    )
    with _open_output_stream(f"{folder}/frames/{file_name}") as file:
        for batch in chain([first_batch], batches):
            for block in iter_text_blocks(batch["text"], ENCODING_BLOCK_BYTES):
                arrays = id_arrays(batch["text"][block].to_pylist())
                frames = [compressor.compress(ids.tobytes()) for ids in arrays]
                file.write(b"".join(frames))
                token_offsets = tokens_written + segment_offsets(list(map(len, arrays)))
                byte_offsets = bytes_written + segment_offsets(list(map(len, frames)))
                tokens_written, bytes_written = token_offsets[-1], byte_offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][block],
                        "start": token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                        "file": pa.repeat(file_name, len(frames)),
                        "offset": byte_offsets[:-1],
                        "n_bytes": np.diff(byte_offsets),
                        "part": np.full(len(frames), partition_id, np.int32),
                    }
                )


def _to_global_offsets(entries: DataFrame) -> DataFrame:
    """Convert `start` from a file-relative to a global token offset. Collects one row per file."""
    totals = sorted(entries.groupBy("part").agg(F.sum("n_tokens")).collect())
    base_offsets = zip(
        (part for part, _ in totals),
        accumulate((n_tokens for _, n_tokens in totals), initial=0),
    )
    offsets_df = broadcast(
        create_small_dataframe(
            entries.sparkSession, base_offsets, "part int, earlier long"
        )
    )
    index_df = entries.join(offsets_df, "part").withColumn(
        "start", col("start") + col("earlier")
    )
    return index_df.drop("part", "earlier")


def _coalesce_reads(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group sorted index rows into contiguous ranges that can each be fetched in one read."""
    offsets = entries["offset"].to_numpy()
    file_ids = entries["file"].dictionary_encode().indices.to_numpy()
    has_gap = np.diff(offsets) != entries["n_bytes"].to_numpy()[:-1]
    splits = (
        np.flatnonzero(
            has_gap | (np.diff(file_ids) != 0) | (np.diff(offsets // _READ_BYTES) != 0)
        )
        + 1
    )
    return (
        entries[start:stop]
        for start, stop in pairwise([0, *splits.tolist(), len(entries)])
        if stop
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _open_output_stream(uri: str) -> pa.NativeFile:
    fs, path = _resolve_file_system(uri)
    return fs.open_output_stream(path, compression=None)


def _read_bytes(uri: str, offset: int = 0, length: int | None = None) -> bytes:
    fs, path = _resolve_file_system(uri)
    with fs.open_input_file(path) as file:
        return file.read_at(file.size() if length is None else length, offset)
