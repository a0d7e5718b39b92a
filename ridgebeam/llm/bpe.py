"""Byte-level BPE encoding and decoding using a memory-mapped lexicon of frequent words.

The most frequent words in a corpus are compiled with their token IDs into a minimal finite-state
transducer. Executors fetch it once as a file and memory-map it. Words missing from the lexicon
fall back to exact BPE merging, so the lexicon affects performance but never the token IDs.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import lru_cache, partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, floor, log2

from ridgebeam.llm import packets, text
from ridgebeam.llm.bpe_vocabulary import Vocabulary
from ridgebeam.llm.lexicon import MAX_WORD_BYTES, Lexicon
from ridgebeam.llm.packets import Batches
from ridgebeam.llm.tables import column, configure_python_tasks, materialize
from ridgebeam.runtime import new_scratch_folder, repartition_if_small
from ridgebeam.sources import files

LEXICON_WORDS = 50_000
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Tokenizer:
    """A compiled lexicon and vocabulary that this application's executors load by file name."""

    file_name: str

    def encode(self, texts: Column) -> Column:
        """Encode each text as token IDs, matching the output of the ``tokenizers`` library.

        No tokens are added, and there is no truncation or padding. Special tokens in the text map
        to their IDs. Null or empty text yields an empty array.
        """
        return _apply_udf_once(self.encode_batch, "array<int>", texts.cast("string"))

    def decode(self, ids: Column) -> Column:
        """Decode each list of token IDs to text, including special tokens.

        A null list yields an empty string, null and unknown IDs are skipped, and invalid UTF-8
        bytes are replaced with U+FFFD.
        """
        return _apply_udf_once(self.decode_batch, "string", ids)

    def round_trip(self, texts: Column) -> Column:
        """Return a struct of each text's ``ids`` and ``decoded`` text, computed in a single UDF."""

        def encode_decode(batch: pa.Array) -> pa.Array:
            ids = self.encode_batch(batch)
            return pa.StructArray.from_arrays(
                [ids, self.decode_batch(ids)], ["ids", "decoded"]
            )

        return _apply_udf_once(
            encode_decode, "ids array<int>, decoded string", texts.cast("string")
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of texts inside a task. See :meth:`encode`."""
        tables = _load_tokenizer_arrays(self.file_name)
        chunks = [
            encode_texts(*tables, texts[rows])
            for rows in text.iter_row_slices(texts, 2 << 20)
        ]
        return pa.concat_arrays(chunks or [pa.array([], pa.list_(pa.int32()))])

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow array of token ID lists inside a task. See :meth:`decode`."""
        vocabulary, _ = _load_tokenizer_arrays(self.file_name)
        chunks = [
            vocabulary.spell(id_lists[i : i + 256])
            for i in range(0, len(id_lists), 256)
        ]
        return pa.concat_arrays(chunks or [pa.array([], pa.string())])


def compile_tokenizer(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    text_column: str = "text",
    lexicon_words: int = LEXICON_WORDS,
) -> Tokenizer:
    """Compile a lexicon of the ``lexicon_words`` most frequent words, breaking ties bytewise.

    ``tokenizer_file`` is a local ``tokenizers`` JSON file or a ``.tiktoken`` rank file, and
    defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``. Only the text column is read, and rows
    are not deduplicated before counting. A corpus with no words yields an empty lexicon.
    """
    spark = docs.sparkSession
    configure_python_tasks(spark)
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    parse = (
        Vocabulary.from_ranks if path.suffix == ".tiktoken" else Vocabulary.from_json
    )
    vocabulary = parse(path.read_bytes())
    texts = repartition_if_small(docs).select(
        column(text_column).cast("string").alias("text")
    )
    count_words = partial(_count_words, spark.sparkContext.broadcast(vocabulary))
    counts = (
        texts.mapInArrow(count_words, "word binary, uses long")
        .groupBy("word")
        .sum("uses")
    )
    words = _get_most_frequent_words(
        materialize(counts.toDF("word", "uses"), "words"), lexicon_words
    )
    ids = _build_list_array(*vocabulary.merge(words), len(words))
    lexicon = Lexicon.compile(dict(zip(words.to_pylist(), ids.to_pylist())))
    return Tokenizer(_distribute_arrays(spark, vars(vocabulary) | vars(lexicon)))


def encode_texts(
    vocabulary: Vocabulary, lexicon: Lexicon, texts: pa.Array
) -> pa.ListArray:
    """Encode texts as token IDs, looking up or merging each distinct word only once."""
    words, text_offsets = vocabulary.split(texts)
    words = words.dictionary_encode()
    in_lexicon, word_idx, ids = lexicon.lookup(words.dictionary)
    misses = np.flatnonzero(~in_lexicon)
    miss_idx, new_ids = vocabulary.merge(words.dictionary.take(misses))
    word_idx = np.concatenate((word_idx, misses[miss_idx]))
    ids = np.concatenate((ids, new_ids))
    ids_per_word = _build_list_array(word_idx, ids, len(in_lexicon)).take(words.indices)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(text_offsets), ids_per_word.values
    )


def _apply_udf_once(
    func: Callable[[pa.Array], pa.Array], return_type: str, col: Column
) -> Column:
    @arrow_udf(return_type)
    def batch_udf(batch: pa.Array) -> pa.Array:
        return func(batch)

    # Mark the UDF nondeterministic, or Spark re-evaluates it in every expression that uses it.
    return batch_udf.asNondeterministic()(col)


def _build_list_array(
    parent_indices: np.ndarray, ids: np.ndarray, num_lists: int
) -> pa.ListArray:
    offsets = text.counts_to_offsets(np.bincount(parent_indices, minlength=num_lists))
    return pa.ListArray.from_arrays(
        offsets, ids[np.argsort(parent_indices, kind="stable")]
    )


def _count_words(vocabulary: Broadcast, batches: Batches) -> Batches:
    counts = (
        vocabulary.value.split(b["text"])[0].value_counts()
        for b in text.split_batches(batches)
    )
    for table in packets.buffer_tables(map(pa.Table.from_struct_array, counts)):
        table = table.filter(
            pc.less_equal(pc.binary_length(table["values"]), MAX_WORD_BYTES)
        )
        words = table["values"].combine_chunks().dictionary_encode()
        totals = np.bincount(
            words.indices.to_numpy(), table["counts"].to_numpy()
        ).astype(np.int64)
        yield pa.record_batch(
            {"word": words.dictionary.cast(pa.binary()), "uses": totals}
        )


def _get_most_frequent_words(counts: DataFrame, top_k: int) -> pa.Array:
    """Return the ``top_k`` words, pruning rare ones with a histogram to reduce data transfer."""
    bucketed = counts.withColumn("level", floor(8 * log2("uses")))
    histogram = sorted(bucketed.groupBy("level").count().collect(), reverse=True)
    cumulative_counts = zip(
        histogram, accumulate(num_words for _, num_words in histogram)
    )
    min_level = next(
        (row.level for row, num_words in cumulative_counts if num_words >= top_k), 0
    )
    candidates = bucketed.filter(F.col("level") >= min_level).orderBy(
        desc("uses"), "word"
    )
    return (
        candidates.limit(top_k)
        .toArrow()["word"]
        .combine_chunks()
        .cast(pa.large_binary())
    )


def _distribute_arrays(spark: SparkSession, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays to an Arrow file in shared storage and distribute it to the executors."""
    table = pa.table(
        {n: pa.ListArray.from_arrays([0, len(a)], a) for n, a in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    path = new_scratch_folder(spark, "lexicon") + ".arrow"
    files.write_bytes(spark, path, sink.getvalue().to_pybytes())
    spark.sparkContext.addFile(path)
    return posixpath.basename(path)


@lru_cache(maxsize=4)
def _load_tokenizer_arrays(file_name: str) -> tuple[Vocabulary, Lexicon]:
    table = pa.ipc.open_file(pa.memory_map(SparkFiles.get(file_name))).get_batch(0)
    return tuple(
        cls(*(table[field.name].values.to_numpy() for field in fields(cls)))
        for cls in (Vocabulary, Lexicon)
    )
