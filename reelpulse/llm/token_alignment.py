"""Token alignment of a corpus across two tokenizers, for model distillation or vocabulary transfer.

Texts are encoded and aligned within their partition (:mod:`reelpulse.llm.shared_cuts`). Only id pair counts are
shuffled. Persist the result of :func:`align` before counting to avoid encoding twice.
"""

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.errors import ConfigurationError
from reelpulse.llm.encoders import Encoder, load_encoder
from reelpulse.llm.frames import (
    join_lookup,
    temp_column_name,
    text_bytes,
    with_struct_fields,
)
from reelpulse.llm.shared_cuts import (
    A_ENDS,
    B_ENDS,
    GROUP_ENDS,
    AlignmentPaths,
    find_shared_boundaries,
    trace_alignment_paths,
)
from reelpulse.llm.workers import (
    build_binary_array,
    flatten_binary_array,
    apply_arrow_udf,
    sizes_to_offsets,
    sum_segments,
    ship_package,
    iter_slices,
    build_struct_array,
)
from reelpulse.operators.joins import lookup_join
from reelpulse.sources.workspace import checkpoint

DEFAULT_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Maximum number of id pairs to broadcast, at 17 bytes each. Affects the query plan but not the result.
MAX_BROADCAST_PAIRS = 2_000_000

_ALIGNMENT_SCHEMA = "n_a LONG, n_b LONG, n_groups LONG, n_links LONG, a_ids BINARY, b_ids BINARY, path BINARY"
_LINK_COLUMNS = ("a_ids", "b_ids", "path")
_PAIR_KEY_SQL = "shiftleft(a_id, 32) | b_id"
_TOKEN_ID_DTYPE = np.dtype("<u4")
# This Python worker's most recently used aligner, keyed by a digest of its tokenizer files.
_aligner_cache: dict[str, "Aligner"] = {}


def align(
    documents: DataFrame,
    a: str | None = None,
    b: str | None = None,
    listing: bool = False,
) -> DataFrame:
    """Encode each full ``text``, prefixed with a space, using tokenizer files ``a`` and ``b``, and align the tokens.

    The files are byte-level ``tokenizers`` JSON or SentencePiece models, with defaults in ``$TOKENIZER_DIR``. Special
    tokens are not used, and their strings are treated as plain text. Adds ``a_ids`` and ``b_ids``, packed as
    little-endian uint32; ``path``, one byte per link as in :class:`AlignmentPaths`; and the counts ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links``. If ``listing`` is set, also adds ``groups``, formatted as ``a1,a2|b1;a3|b2,b3``.

    A text gets no tokens if it is null or empty, or if either tokenizer fails to round-trip it exactly. Rows are
    processed independently, so duplicates get identical results and empty input gives empty output. Existing columns
    with these names are overwritten; all others are preserved.
    """
    file_contents = [
        _read(path, default) for path, default in zip((a, b), DEFAULT_TOKENIZERS)
    ]
    cache_key = "".join(
        hashlib.sha256(content).hexdigest() for content in file_contents
    )
    tokenizers_broadcast = documents.sparkSession.sparkContext.broadcast(file_contents)

    def align_batch(texts: pa.Array) -> pa.Array:
        return _get_aligner(cache_key, tokenizers_broadcast).align(texts, listing)

    schema = f"{_ALIGNMENT_SCHEMA}, groups STRING" if listing else _ALIGNMENT_SCHEMA
    return with_struct_fields(
        documents, apply_arrow_udf(documents, align_batch, schema, text_bytes("text"))
    )


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the ``links`` for each linked ``a_id`` and ``b_id`` pair across all rows, including duplicates.

    ``best`` marks the pairs with the highest count for their ``b_id``, including ties. These pairs map one vocabulary
    to the other. Counts are pre-aggregated in each task before the shuffle to avoid skew from frequent pairs.
    """

    def count_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_counts = (
                pc.value_counts(_decode_pair_keys(*batch[chunk].columns)[0])
                for chunk in iter_slices(batch["a_ids"])
            )
            counts_table = pa.Table.from_batches(
                map(pa.RecordBatch.from_struct_array, chunk_counts)
            )
            sums = counts_table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield from pa.table(
                {"pair": sums["values"], "links": sums["counts_sum"]}
            ).to_batches()

    ship_package(aligned_df.sparkSession)
    partial_counts_df = aligned_df.select(*_LINK_COLUMNS).mapInArrow(
        count_partition_pairs, "pair LONG, links LONG"
    )
    id_columns = F.expr("shiftright(pair, 32) AS a_id"), F.expr(
        f"pair & {2**32 - 1} AS b_id"
    )
    counts_df = checkpoint(
        partial_counts_df.groupBy(*id_columns).agg(F.expr("sum(links) AS links"))
    )
    max_counts_df = counts_df.groupBy("b_id").agg(F.expr("max(links) AS highest"))
    return checkpoint(
        lookup_join(counts_df, max_counts_df, ["b_id"]).selectExpr(
            "a_id", "b_id", "links", "links = highest AS best"
        )
    )


def with_link_counts(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Add or overwrite ``n_best``, the row's number of best-pair links, and ``count_sum``, the sum of its link counts.

    Pairs missing from ``counts_df`` contribute zero. If there are more than ``max_broadcast_pairs`` pairs, only those
    with over ``1 / max_broadcast_pairs`` of all links are broadcast, which bounds the broadcast size. The remaining
    pairs are rare, so they can be joined without hot keys.
    """
    pairs_df = counts_df.selectExpr(f"{_PAIR_KEY_SQL} AS pair", "links", "best")
    num_pairs, total_links = pairs_df.selectExpr("count(*)", "sum(links)").first()
    rare_threshold = (
        0 if num_pairs <= max_broadcast_pairs else total_links // max_broadcast_pairs
    )
    frequent_pairs = (
        pairs_df.filter(f"links > {rare_threshold}").toArrow().sort_by("pair")
    )
    pairs_broadcast = aligned_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_pairs.columns]
    )

    def look_up_frequent_pairs(*link_columns: pa.Array) -> pa.Array:
        return _look_up(*_decode_pair_keys(*link_columns), *pairs_broadcast.value)

    lookup_col = temp_column_name()
    rare_best_col = temp_column_name()
    rare_sum_col = temp_column_name()
    schema = "n_best LONG, count_sum LONG, rest ARRAY<LONG>"
    df = aligned_df.withColumn(
        lookup_col,
        apply_arrow_udf(
            aligned_df, look_up_frequent_pairs, schema, *map(F.col, _LINK_COLUMNS)
        ),
    )
    totals = {
        "n_best": F.col(lookup_col)["n_best"],
        "count_sum": F.col(lookup_col)["count_sum"],
    }
    if rare_threshold:
        join_key = temp_column_name()
        unmatched_col = temp_column_name()
        df = df.withColumn(join_key, F.unhex(F.md5("a_ids")))
        unmatched_df = (
            df.select(join_key, F.col(lookup_col)["rest"].alias(unmatched_col))
            .filter(F.size(unmatched_col) > 0)
            .distinct()
        )
        rare_df = lookup_join(
            unmatched_df.select(join_key, F.explode(unmatched_col).alias("pair")),
            pairs_df.filter(f"links <= {rare_threshold}"),
            ["pair"],
        )
        rare_totals_df = rare_df.groupBy(join_key).agg(
            F.count_if("best").alias(rare_best_col), F.sum("links").alias(rare_sum_col)
        )
        df = join_lookup(
            df.withColumns(totals).drop(lookup_col),
            rare_totals_df,
            **{join_key: F.col(join_key)},
        ).drop(join_key)
        totals = {
            name: F.col(name) + F.coalesce(rare_col, F.lit(0))
            for name, rare_col in zip(totals, (rare_best_col, rare_sum_col))
        }
    return df.withColumns(totals).drop(lookup_col, rare_best_col, rare_sum_col)


class Aligner:
    """Encodes the same texts with two encoders and aligns the resulting tokens."""

    def __init__(self, a: Encoder, b: Encoder):
        self.encoders = a, b
        token_ids = range(max(len(a.spellings), len(b.spellings)))
        self._written = pa.array(
            [
                f"{token_id}{delimiter}"
                for token_id in token_ids
                for delimiter in (",", "|", ";", "")
            ]
        )

    def align(self, texts: pa.Array, listing: bool = False) -> pa.StructArray:
        """Compute the output columns of :func:`align` for a binary array with no nulls."""
        prefixed = pc.binary_join_element_wise(
            pa.scalar(b" ", texts.type), texts, pa.scalar(b"", texts.type)
        )
        valid_indices = np.flatnonzero(pc.binary_length(texts))
        prefixed = prefixed.take(valid_indices).cast(pa.binary())
        encodings = [encoder.encode(prefixed) for encoder in self.encoders]
        is_lossless = np.logical_and(
            *(
                _tokens_match_text(encoder, ids, prefixed)
                for encoder, ids in zip(self.encoders, encodings)
            )
        )
        encodings, valid_indices = [
            ids.filter(is_lossless) for ids in encodings
        ], valid_indices[is_lossless]

        def to_row_offsets(sizes: pa.Array) -> np.ndarray:
            row_sizes = np.zeros(len(texts), np.int64)
            row_sizes[valid_indices] = sizes
            return sizes_to_offsets(row_sizes)

        ids = [
            encoding.flatten().to_numpy().astype(_TOKEN_ID_DTYPE)
            for encoding in encodings
        ]
        bounds = [
            to_row_offsets(pc.list_value_length(encoding)) for encoding in encodings
        ]
        token_lengths = (
            pc.binary_length(encoder.spellings).to_numpy() for encoder in self.encoders
        )
        ends = [
            np.cumsum(lengths[side_ids], dtype=np.int64)
            for lengths, side_ids in zip(token_lengths, ids)
        ]
        shared_boundaries = find_shared_boundaries(*ends, bounds[0])
        paths = trace_alignment_paths(
            *ends,
            shared_boundaries,
            to_row_offsets(pc.binary_length(prefixed).filter(is_lossless)),
        )
        packed = [
            build_binary_array(
                side_ids.view(np.uint8), starts * _TOKEN_ID_DTYPE.itemsize
            )
            for side_ids, starts in zip(ids, bounds)
        ]
        return build_struct_array(
            n_a=np.diff(bounds[0]),
            n_b=np.diff(bounds[1]),
            n_groups=sum_segments(paths.steps == GROUP_ENDS, paths.bounds),
            n_links=np.diff(paths.bounds),
            a_ids=packed[0],
            b_ids=packed[1],
            path=build_binary_array(*paths),
            **({"groups": self._listing(*ids, *bounds, paths)} if listing else {}),
        )

    def _listing(
        self, a_ids, b_ids, a_bounds, b_bounds, paths: AlignmentPaths
    ) -> pa.Array:
        """Format each text's groups as delimited token ids, with side A before side B in each group."""
        a_ends_group, b_ends_group = (
            paths.steps[paths.steps != other_side] == GROUP_ENDS
            for other_side in (B_ENDS, A_ENDS)
        )
        group_sizes = np.column_stack(
            [
                np.diff(np.flatnonzero(ends_group), prepend=-1)
                for ends_group in (a_ends_group, b_ends_group)
            ]
        )
        is_side_a = np.repeat(
            np.tile([True, False], len(group_sizes)), group_sizes.ravel()
        )
        string_indices = np.empty(len(is_side_a), np.int64)
        bounds = a_bounds + b_bounds
        string_indices[is_side_a], string_indices[~is_side_a] = (
            4 * a_ids + a_ends_group,
            4 * b_ids + 2 * b_ends_group,
        )
        string_indices[bounds[1:][np.diff(bounds) > 0] - 1] += 1
        data, offsets = flatten_binary_array(self._written.take(string_indices))
        return build_binary_array(data, offsets[bounds]).view(pa.string())


def _read(path: str | None, default_filename: str) -> bytes:
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            f"Name the tokenizer files, or set TOKENIZER_DIR to the folder that holds {default_filename}."
        )
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], default_filename)
    ).read_bytes()


def _get_aligner(cache_key: str, tokenizers_broadcast) -> Aligner:
    if cache_key not in _aligner_cache:
        _aligner_cache.clear()
        _aligner_cache[cache_key] = Aligner(
            *map(load_encoder, tokenizers_broadcast.value)
        )
    return _aligner_cache[cache_key]


def _tokens_match_text(
    encoder: Encoder, ids: pa.ListArray, texts: pa.Array
) -> np.ndarray:
    """Check whether each text equals the concatenated bytes of its tokens."""
    data, offsets = flatten_binary_array(encoder.spellings.take(ids.values))
    return pc.equal(
        build_binary_array(data, offsets[ids.offsets.to_numpy()]), texts
    ).to_numpy(zero_copy_only=False)


def _decode_pair_keys(
    a_ids: pa.Array, b_ids: pa.Array, path: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's id pair packed into a 64-bit key, and the offset of each row's links."""
    paths = AlignmentPaths(*flatten_binary_array(path))
    a, b = (
        flatten_binary_array(ids)[0].view(_TOKEN_ID_DTYPE)[paths.tokens(side)]
        for ids, side in ((a_ids, A_ENDS), (b_ids, B_ENDS))
    )
    return a.astype(np.int64) << 32 | b, paths.bounds


def _look_up(
    pair_keys: np.ndarray,
    bounds: np.ndarray,
    lookup_keys: np.ndarray,
    link_counts: np.ndarray,
    is_best: np.ndarray,
) -> pa.Array:
    """Return per-row totals for links found in the sorted ``lookup_keys``, with unmatched pair keys in ``rest``."""
    encoded = pa.array(pair_keys).dictionary_encode()
    unique_keys = encoded.dictionary.to_numpy()
    inverse = encoded.indices.to_numpy()
    positions = np.searchsorted(lookup_keys, unique_keys)
    is_matched = positions < np.searchsorted(lookup_keys, unique_keys, "right")
    values = np.zeros((2, len(unique_keys)), np.int64)
    values[:, is_matched] = (
        is_best[positions[is_matched]],
        link_counts[positions[is_matched]],
    )
    unmatched = np.flatnonzero(~is_matched[inverse])
    return build_struct_array(
        n_best=sum_segments(values[0][inverse], bounds),
        count_sum=sum_segments(values[1][inverse], bounds),
        rest=pa.ListArray.from_arrays(
            np.searchsorted(unmatched, bounds).astype(np.int32), pair_keys[unmatched]
        ),
    )
