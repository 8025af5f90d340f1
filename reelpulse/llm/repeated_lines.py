"""Corpus-wide deduplication of lines and passages using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A run of consecutive lines is *long* if it meets the line or word threshold. A line's window is the shortest long run
starting at that line, and the minimum line hash in a window is a fingerprint. Two copies of a long run contain the
same windows, so they are guaranteed to share a fingerprint.

Positions with a shared fingerprint are extended line by line in both directions, and each extension is matched to
its first occurrence. There is no pairwise comparison, so even a line found in a third of the corpus costs one row
per occurrence, and a duplicate is still detected when the line's first occurrence has a different context.
Overlapping or adjacent matches are merged into runs of any length.

Two additional passes find duplicates outside these runs. Isolated duplicate lines are matched individually. Passages
that start and end mid-line are winnowed at the word level: consecutive windows that select the same word form a
*stretch*. Identical stretches are matched as a unit. Individual windows are matched only where distinct stretches
share a fingerprint and a *flank*, the context words on one side of it. Every window contains a complete flank, so
this finds all duplicate windows without shuffling a row per corpus word, per window around a common phrase, or per
cycle of a periodic phrase.

Only built-in Spark SQL is used. Texts are shuffled only to hash those individual windows and to apply the deletions.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.frames import join_lookup, eager_shuffle_cleanup, temp_column_name
from reelpulse.llm.words import WORD_PATTERN
from reelpulse.operators.joins import lookup_join, union_by_name
from reelpulse.sources import workspace
from reelpulse.sources.workspace import checkpoint

_RUNS_TYPE = "ARRAY<STRUCT<first_line: INT, last_line: INT, source_doc_id: BIGINT>>"
_PASSAGES_TYPE = "ARRAY<STRUCT<first_word: INT, last_word: INT, source_doc_id: BIGINT>>"
# Splitting on a single literal character skips the regex engine, so only texts with uncommon whitespace incur its cost.
_NORMALIZED_TEXT_SQL = r"""IF(contains(text, '\r') OR contains(text, '\t') OR contains(text, '\u000B') OR contains(text, '\u000C'),
    regexp_replace(text, r'[\x09-\x0D]', ' '), array_join(split(text, '\n'), ' '))"""
_WORDS_SQL = f"array_remove(split({_NORMALIZED_TEXT_SQL}, ' '), '')"
_HAS_WORD_SQL = r"trim(LEADING ' \t\u000B\u000C\r' FROM line) != ''"
# These three settings affect performance only, not the result.
_FINGERPRINT_WORDS = 10
_FAST_PATH_NEIGHBOURS = 6
_CROWD_SIZE = 1000

# The tables staged here hold hashes and positions, where dictionary encoding and statistics are slow and save little.
staged = partial(workspace.staged, dictionary=False, statistics=False)


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a long run: ``min_lines`` non-blank lines, or ``min_words`` words regardless of line count."""

    min_lines: int = 3
    min_words: int | None = 50

    def is_met(self, lines: str, words: str) -> str:
        """Build a SQL predicate that checks whether the given line and word counts qualify as a long run."""
        return f"{lines} >= {self.min_lines}" + (
            f" OR {words} >= {self.min_words}" if self.min_words else ""
        )


def delete_repeats(
    documents: DataFrame, passage_words: int = RunThresholds.min_words
) -> DataFrame:
    """Deduplicate lines and passages of at least ``passage_words`` words in ``text``, keeping first occurrences.

    A duplicate line can be as short as one word, and the blank lines after it are also removed. Passages can start
    and end anywhere and are compared word by word, ignoring whitespace. Both are detected in the original texts.

    Adds the same line-level columns as :func:`delete_repeated_runs`, with the same handling of ordering, nulls and
    duplicate rows. Also adds or replaces ``deleted_passages``, whose entries hold the zero-based ``first_word`` and
    ``last_word`` and the ``source_doc_id``. Passages and runs may overlap.
    """
    join_keys = {"doc_id": F.col("doc_id").cast("long"), "version": _text_hash()}
    with eager_shuffle_cleanup(documents.sparkSession):
        runs = find_repeated_lines(documents)
        passages = find_repeated_passages(documents, passage_words)
    deletions = runs.join(passages, list(join_keys), "full")
    annotated = join_lookup(
        documents,
        deletions.withColumn("deleted_runs", F.expr("coalesce(deleted_runs, array())")),
        **join_keys,
    )
    all_lines_sql = "split(text, '\\n')"
    all_deleted_sql = f"get(deleted_runs, 0).first_line = 0 AND get(deleted_runs, 0).last_line = size({all_lines_sql}) - 1"
    lines_sql = f"IF(deleted_passages IS NULL OR {all_deleted_sql}, {all_lines_sql}, {_remove_passages_sql()})"
    deleted_passages = F.expr(
        f"coalesce(deleted_passages, CAST(array() AS {_PASSAGES_TYPE}))"
    )
    return _remove_runs(annotated, lines_sql).withColumn(
        "deleted_passages", deleted_passages
    )


def delete_repeats_and_drop_fragments(
    documents: DataFrame, min_words: int = 50, min_fraction: float = 0.2
) -> DataFrame:
    """Apply :func:`delete_repeats` and drop documents reduced below ``min_words`` or ``min_fraction`` of their bytes.

    Such fragments are just the edits of a near-duplicate, not usable text. Unmodified documents are always kept.
    """
    original_size_col = temp_column_name()
    deduplicated = delete_repeats(
        documents.withColumn(original_size_col, F.octet_length("text"))
    )
    # The generator stops Spark from inlining the deletion expression into the filter and evaluating it repeatedly.
    with_barrier = deduplicated.withColumn("text", F.explode(F.array("text")))
    has_min_words = F.col("text").rlike(rf"\A(?:\s*+{WORD_PATTERN}+){{{min_words}}}")
    size = F.octet_length("text")
    return with_barrier.filter(
        size.eqNullSafe(F.col(original_size_col))
        | has_min_words & (size >= min_fraction * F.col(original_size_col))
    ).drop(original_size_col)


def delete_repeated_runs(
    documents: DataFrame, long_run: RunThresholds = RunThresholds()
) -> DataFrame:
    """Remove duplicate long runs from ``text``, keeping the first occurrence by ``doc_id`` and line number.

    Adds ``n_deleted_lines`` and ``deleted_runs``, whose entries hold the zero-based ``first_line`` and ``last_line``
    and the ``source_doc_id`` where the start of the run first occurs. Existing columns with these names are replaced;
    all others are preserved.

    Lines are split on ``\\n`` and compared exactly, by hash. Blank lines neither count towards a run nor break it, and
    are removed when inside a match. No rows are dropped: full duplicates get empty text, and null text stays null.
    Rows with a null id are left unchanged and never used as a source. Rows with the same id and text are treated as
    one document and get the same result. Empty input produces empty output.
    """
    deletions = find_repeated_runs(documents, long_run)
    annotated = join_lookup(
        documents, deletions, doc_id=F.col("doc_id").cast("long"), version=_text_hash()
    )
    return _remove_runs(annotated, "split(text, '\\n')")


def find_repeated_lines(documents: DataFrame) -> DataFrame:
    """Find individual duplicate lines and merge them with the runs :func:`find_repeated_runs` finds by line count."""
    long_runs = find_repeated_runs(documents, RunThresholds(min_words=None))
    runs = long_runs.selectExpr("doc_id", "version", "inline(deleted_runs)")
    nonblank_indices_sql = f"array_compact(transform(lines, (line, place) -> IF({_HAS_WORD_SQL}, place, NULL)))"
    lines = (
        _versions(documents)
        .selectExpr("doc_id", "version", "split(text, '\\n') AS lines")
        .withColumn("places", F.expr(nonblank_indices_sql))
        .selectExpr("*", "posexplode_outer(places) AS (number, place)")
        .filter("place IS NOT NULL")
        .selectExpr(
            "doc_id",
            "version",
            "xxhash64(lines[place]) AS fingerprint",
            "xxhash64(1, lines[place]) AS extension",
            "IF(number = 0, 0, place) AS first_line",
            "coalesce(get(places, number + 1), size(lines)) - 1 AS last_line",
        )
    )
    with (
        staged(lines) as positions,
        staged(_filter_shared_fingerprints(positions)) as candidates,
    ):
        return checkpoint(
            _merge_into_runs(runs.unionByName(_find_duplicate_extensions(candidates)))
        )


def find_repeated_passages(
    documents: DataFrame, passage_words: int = RunThresholds.min_words
) -> DataFrame:
    """Return ``deleted_passages`` for each document with duplicate passages, keyed by ``doc_id`` and ``version``."""
    texts = _versions(documents)
    with (
        staged(_winnow_word_windows(texts, passage_words)) as stretches,
        staged(
            _filter_shared_fingerprints(stretches.filter("NOT echo").drop("echo"))
        ) as candidates,
        staged(
            _find_first_occurrences(
                candidates, "word", "last_word", "behind", "left_flank", "right_flank"
            )
        ) as sources,
        staged(
            _differing_windows(texts, sources.select("source.*"), passage_words)
        ) as windows,
    ):
        periodic_repeats = stretches.filter("echo").select(
            "doc_id", "version", "first_word", "last_word"
        )
        matches = union_by_name(
            _filter_after_first_occurrence(candidates, sources, "word"),
            _find_duplicate_windows(windows, passage_words),
            periodic_repeats,
        )
        return checkpoint(
            _merge_into_runs(matches, "word").withColumnRenamed(
                "deleted_runs", "deleted_passages"
            )
        )


def find_repeated_runs(
    documents: DataFrame, long_run: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return ``deleted_runs`` for each document with duplicate runs, keyed by ``doc_id`` and ``version`` (text hash)."""
    with staged(compute_fingerprints(documents, long_run)) as positions:
        with staged(
            _extend_matches(_filter_shared_fingerprints(positions), long_run)
        ) as extensions:
            return checkpoint(_merge_into_runs(_find_duplicate_extensions(extensions)))


def compute_fingerprints(
    documents: DataFrame, long_run: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return one row for each line whose hash is the rightmost minimum of a window.

    ``context`` holds the lines that can share a window with it, each with its line number (``place``), ``words`` and a
    secondary hash (``check``). ``centre`` is the index of the selected line within ``context``.
    """
    radius = long_run.min_lines - 1
    word_count_sql = (
        f"regexp_count(line, r'{WORD_PATTERN}')"
        if long_run.min_words
        else f"int({_HAS_WORD_SQL})"
    )
    line_struct_sql = f"""(line, place) -> struct(
        xxhash64(line) AS hash,
        struct(place, {word_count_sql} AS words, xxhash64(1, line) AS check) AS about)"""
    lines_sql = f"filter(transform(split(text, '\\n'), {line_struct_sql}), line -> line.about.words > 0)"
    selected_sql = f"array_distinct(array_compact(transform(lines, (opening, start) -> {_window_minimum_sql(long_run)})))"
    return (
        _versions(documents)
        .selectExpr("doc_id", "version", f"{lines_sql} AS lines")
        .selectExpr(
            "doc_id",
            "version",
            "lines.hash AS hashes",
            "lines.about AS about",
            f"{selected_sql} AS selected",
        )
        .selectExpr("*", "explode_outer(selected) AS at")
        .filter("at IS NOT NULL")
        .selectExpr(
            "doc_id",
            "version",
            "hashes[at] AS fingerprint",
            f"least(at, {radius}) AS centre",
            f"slice(about, greatest(at - {radius}, 0) + 1, least(at, {radius}) + 1 + {radius}) AS context",
        )
    )


def _window_minimum_sql(long_run: RunThresholds) -> str:
    """Build SQL for the index of the rightmost minimum hash in the window of ``lines`` at ``start``.

    The expression evaluates to null if no window starts there.
    """
    size = long_run.min_lines
    window_sql = f"slice(lines, start + 1, {size})"
    if not long_run.min_words:
        reverse_position_sql = f"int(array_position(reverse({window_sql}.hash), array_min({window_sql}.hash)))"
        return f"IF(start + {size} <= size(lines), start + {size} - {reverse_position_sql}, NULL)"
    is_long_sql = long_run.is_met("seen.lines", "seen.words")
    return f"""aggregate(
        {window_sql},
        struct(0 AS lines, 0 AS words, start AS least),
        (seen, line) -> IF({is_long_sql}, seen, struct(
            seen.lines + 1 AS lines,
            seen.words + line.about.words AS words,
            IF(line.hash <= lines[seen.least].hash, start + seen.lines, seen.least) AS least)),
        seen -> IF({is_long_sql}, seen.least, NULL))"""


def _text_hash() -> Column:
    return F.xxhash64("text")


def _versions(documents: DataFrame) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("long"), _text_hash().alias("version"), "text"
    )
    return texts.filter("doc_id IS NOT NULL")


def _filter_shared_fingerprints(positions: DataFrame, *extra_exprs: str) -> DataFrame:
    """Keep positions whose fingerprint occurs more than once. ``extra_exprs`` may reference its ``count``."""
    shared_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .selectExpr("fingerprint", *extra_exprs)
    )
    return _join_on_hash(positions, shared_fingerprints, "fingerprint")


def _join_on_hash(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join on a 64-bit hash. Both sides are reshuffled by its bitwise complement so that skewed keys can be split."""
    return df.join(
        table.withColumnRenamed(key, "sought"), F.expr(f"~{key} = ~sought")
    ).drop("sought")


def _winnow_word_windows(texts: DataFrame, size: int) -> DataFrame:
    """Return one row per stretch of ``size``-word windows. Each window selects its leftmost minimum-hash word.

    A word is selected if the range over which it is the minimum, left and right combined, spans a full window. Most
    words are ruled out by a close neighbour on each side. Words stream through generated code as rows and are never
    materialized.

    ``echo`` flags a periodic repeat: a stretch that duplicates the previous stretch and the word preceding it, and so
    extends an already repeated passage. Of consecutive periodic repeats, only the last is emitted, to mark how far
    that passage extends.
    """
    ngram_size = min(_FINGERPRINT_WORDS, size)
    max_offset = size - ngram_size
    comparisons = {
        "behind": "get(hashes, at - {}) > hash",
        "ahead": "get(hashes, at + {}) >= hash",
    }
    boundary_distance = {"behind": "at", "ahead": f"size(hashes) - {ngram_size} - at"}
    neighbour_offsets = range(1, min(_FAST_PATH_NEIGHBOURS, max_offset // 2) + 1)
    prefilter_sql = " OR ".join(
        " AND ".join(["true", *map(template.format, neighbour_offsets)])
        for template in comparisons.values()
    )
    words = _with_hashes(texts).selectExpr(
        "doc_id", "version", "hashes", "posexplode_outer(hashes) AS (at, hash)"
    )
    words = words.filter(f"({prefilter_sql}) AND {boundary_distance['ahead']} >= 0")
    for side, template in comparisons.items():
        when_clauses = " ".join(
            f"WHEN NOT {template.format(offset + 1)} THEN {offset}"
            for offset in range(max_offset + 1)
        )
        words = _select_via_generator(
            words,
            *words.columns,
            f"least(CASE {when_clauses} END, {max_offset}, {boundary_distance[side]}) AS {side}",
        )
    periodic_flag_sql = f"ahead = {max_offset} AND {_is_periodic_sql('at - 2 * (behind + 1)', size)} AS echo"
    selected = _select_via_generator(
        words.filter(f"behind + ahead >= {max_offset}"),
        *words.columns,
        periodic_flag_sql,
    )
    left_size, right_size = _context_sizes(size)
    return _select_via_generator(
        selected.filter(f"NOT (echo AND {_is_periodic_sql('at - behind - 1', size)})"),
        "doc_id",
        "version",
        f"xxhash64(slice(hashes, at + 1, {ngram_size})) AS fingerprint",
        f"xxhash64(slice(hashes, at - behind + 1, behind + ahead + {ngram_size})) AS extension",
        "at - behind AS first_word",
        f"at + ahead + {ngram_size - 1} AS last_word",
        "behind",
        f"IF(behind >= {left_size}, hash(slice(hashes, at - {left_size} + 1, {left_size})), NULL) AS left_flank",
        f"IF(ahead >= {right_size}, hash(slice(hashes, at + {ngram_size} + 1, {right_size})), NULL) AS right_flank",
        "echo",
    )


def _is_periodic_sql(start: str, size: int) -> str:
    """Build SQL to check if a window plus one period (``behind + 1`` words) at ``start`` repeats one period later."""
    original_sql, shifted_sql = (
        f"slice(hashes, {start} + {shift}, behind + {size + 1})"
        for shift in ("1", "behind + 2")
    )
    return f"IF(get(hashes, {start}) = hash, {original_sql} = {shifted_sql}, false)"


def _select_via_generator(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns via a generator. Codegen gives it a separate method, keeping the code small enough to compile."""
    return df.selectExpr(f"inline(array(struct({', '.join(columns)})))")


def _context_sizes(size: int) -> tuple[int, int]:
    """Return the left and right flank sizes in words. Every window fully contains exactly one of the two flanks."""
    max_offset = max(size - _FINGERPRINT_WORDS, 0)
    return max_offset // 2, max_offset - max_offset // 2 + 1


def _with_hashes(texts: DataFrame) -> DataFrame:
    """Add word ``hashes`` that are lower for longer words. Long words rarely tie in a window, so fewer are selected."""
    hash_sql = "shiftrightunsigned(xxhash64(word), 8) | shiftleft(bigint(~octet_length(word)), 56)"
    return texts.withColumn(
        "hashes", F.expr(f"transform({_WORDS_SQL}, word -> {hash_sql})")
    )


def _split_by_context_side(stretches: DataFrame, size: int) -> DataFrame:
    """Split each stretch into the windows containing its left flank and those containing its right flank.

    Each half's ``fingerprint`` is rehashed to include its flank. Identical windows fall in halves that have the same
    fingerprint.
    """
    split_point_sql = f"first_word + behind - {_context_sizes(size)[0]}"
    halves_sql = f"""stack(2,
        0, left_flank, first_word, least(last_word, {split_point_sql} + {size - 1}),
        1, right_flank, greatest(first_word, {split_point_sql} + 1), last_word) AS (side, flank, first_word, last_word)"""
    return (
        stretches.selectExpr("doc_id", "version", "fingerprint", halves_sql)
        .filter("flank IS NOT NULL")
        .withColumn("fingerprint", F.xxhash64("fingerprint", "side", "flank"))
        .drop("side", "flank")
    )


def _differing_windows(texts: DataFrame, firsts: DataFrame, size: int) -> DataFrame:
    """Return the windows of first-occurrence stretches that share a fingerprint and flank with a different stretch.

    ``crowded`` flags high-frequency fingerprints. Identical windows share a fingerprint, so they get the same flag.
    """
    candidates = (
        _filter_shared_fingerprints(
            _split_by_context_side(firsts, size), f"count > {_CROWD_SIZE} AS crowded"
        )
        .groupBy("doc_id", "version")
        .agg(
            F.expr(
                "collect_list(struct(fingerprint, crowded, first_word, last_word)) AS stretches"
            )
        )
    )
    return (
        lookup_join(texts, candidates, ["doc_id", "version"])
        .withColumn(
            "hashes", F.expr(f"transform({_WORDS_SQL}, word -> xxhash64(word))")
        )
        .selectExpr("doc_id", "version", "hashes", "inline_outer(stretches)")
        .selectExpr(
            "*", f"explode(sequence(first_word, last_word - {size - 1})) AS start"
        )
        .selectExpr(
            "doc_id",
            "version",
            "fingerprint",
            "crowded",
            f"xxhash64(slice(hashes, start + 1, {size})) AS extension",
            "start AS first_word",
        )
    )


def _extend_matches(positions: DataFrame, long_run: RunThresholds) -> DataFrame:
    """Generate candidate long runs by extending each position with preceding and following lines."""
    extents = [
        (left, size)
        for size in range(1, long_run.min_lines + 1)
        for left in range(size)
    ]
    extents_sql = ", ".join(
        f"struct(centre - {left} AS start, {size} AS size)" for left, size in extents
    )
    word_count_sql = " + ".join(
        f"coalesce(get(run, {index}).words, 0)" for index in range(long_run.min_lines)
    )
    return (
        positions.selectExpr("*", f"inline(array({extents_sql}))")
        .filter("start >= 0 AND start + size <= size(context)")
        .withColumn("run", F.expr("slice(context, greatest(start, 0) + 1, size)"))
        .filter(long_run.is_met("size", word_count_sql))
        .selectExpr(
            "fingerprint",
            "xxhash64(fingerprint, run.check) AS extension",
            "doc_id",
            "version",
            "run[0].place AS first_line",
            "run[size - 1].place AS last_line",
        )
    )


def _find_duplicate_extensions(extensions: DataFrame, unit: str = "line") -> DataFrame:
    """Return the extensions that duplicate an earlier occurrence, each with its ``source_doc_id``."""
    return _filter_after_first_occurrence(
        extensions, _find_first_occurrences(extensions, unit), unit
    )


def _find_first_occurrences(
    extensions: DataFrame, unit: str, *extra_columns: str
) -> DataFrame:
    """Return each distinct extension with its number of ``occurrences`` and its first occurrence as ``source``."""
    source = F.struct(
        "doc_id", "version", f"first_{unit}", "fingerprint", *extra_columns
    )
    return extensions.groupBy("extension").agg(
        F.min(source).alias("source"), F.expr("count(*) AS occurrences")
    )


def _filter_after_first_occurrence(
    extensions: DataFrame, sources: DataFrame, unit: str
) -> DataFrame:
    """Keep the extensions that come after their source. Comparing fingerprints guards against hash collisions."""
    position_sql, source_position_sql = (
        f"struct({prefix}doc_id, {prefix}version, {prefix}first_{unit})"
        for prefix in ("", "source.")
    )
    return (
        _join_on_hash(extensions, sources.filter("occurrences > 1"), "extension")
        .filter(
            f"{position_sql} > {source_position_sql} AND fingerprint ^ source.fingerprint = 0"
        )
        .selectExpr(
            "doc_id",
            "version",
            f"first_{unit}",
            f"last_{unit}",
            "source.doc_id AS source_doc_id",
        )
    )


def _find_duplicate_windows(windows: DataFrame, size: int) -> DataFrame:
    """Return the windows that duplicate an earlier occurrence.

    Small groups are sorted within a single task. Skewed (``crowded``) groups use a join that can be split across tasks.
    """
    window_spec = "PARTITION BY extension, fingerprint ORDER BY doc_id, version, first_word ROWS UNBOUNDED PRECEDING"
    last_word = F.expr(f"first_word + {size - 1} AS last_word")
    unskewed_matches = (
        windows.filter("NOT crowded")
        .selectExpr(
            "*",
            f"rank() OVER ({window_spec}) AS copy",
            f"min(doc_id) OVER ({window_spec}) AS source_doc_id",
        )
        .filter("copy > 1")
        .select("doc_id", "version", "first_word", last_word, "source_doc_id")
    )
    return union_by_name(
        unskewed_matches,
        _find_duplicate_extensions(
            windows.filter("crowded").select("*", last_word), "word"
        ),
    )


def _merge_into_runs(matches: DataFrame, unit: str = "line") -> DataFrame:
    """Merge each document's overlapping or adjacent matches into runs.

    A run takes its source from the longest match at its start, and ends at the maximum end position seen before the
    next run. A match with a null source extends the previous run, regardless of the distance between them.
    """
    start_col = f"first_{unit}"
    end_col = f"last_{unit}"
    window_spec = f"PARTITION BY doc_id, version ORDER BY {start_col}, {end_col} DESC, source_doc_id"
    max_end_template = f"max({end_col}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {{}}) AS {{}}"
    run_sql = f"struct({start_col}, coalesce(lead(reached) OVER ({window_spec}), ending) AS {end_col}, source_doc_id) AS run"
    max_end_exprs = max_end_template.format(
        "1 PRECEDING", "reached"
    ), max_end_template.format("UNBOUNDED FOLLOWING", "ending")
    return (
        matches.selectExpr("*", *max_end_exprs)
        .filter(
            f"source_doc_id IS NOT NULL AND (reached IS NULL OR {start_col} > reached + 1)"
        )
        .selectExpr("doc_id", "version", run_sql)
        .groupBy("doc_id", "version")
        .agg(F.expr("sort_array(collect_list(run)) AS deleted_runs"))
    )


def _remove_passages_sql() -> str:
    """Build SQL for the lines of ``text`` with ``deleted_passages`` removed.

    Line numbers are preserved. A line becomes null if all its words are removed.
    """
    tokens_sql = r"regexp_extract_all(text, r'\S++\s*+', 0)"
    retained_sql = """zip_with(
        array_prepend(deleted_passages.last_word, -1),
        array_append(deleted_passages.first_word, size(pieces)),
        (behind, ahead) -> array_join(slice(pieces, behind + 2, ahead - behind - 1), ''))"""
    newlines_sql = r"""transform(deleted_passages, cut -> repeat('\n', size(split(
        array_join(slice(pieces, cut.first_word + 1, cut.last_word - cut.first_word + 1), ''), '\n')) - 1))"""
    joined_sql = f"array_join(zip_with({retained_sql}, {newlines_sql}, (part, ends) -> concat_ws('', part, ends)), '')"
    remaining_text_sql = rf"regexp_extract(text, r'\A\s*', 0) || transform(array({tokens_sql}), pieces -> {joined_sql})[0]"
    return rf"""zip_with(split(text, '\n'), split({remaining_text_sql}, '\n'),
        (whole, rest) -> IF(rest = whole OR rest RLIKE r'{WORD_PATTERN}', rest, NULL))"""


def _remove_runs(annotated: DataFrame, lines: str) -> DataFrame:
    retained_sql = """zip_with(
        array_prepend(deleted_runs.last_line, -1),
        array_append(deleted_runs.first_line, size(lines)),
        (behind, ahead) -> slice(lines, behind + 2, ahead - behind - 1))"""
    remaining_text_sql = f"transform(array({lines}), lines -> array_join(flatten({retained_sql}), '\\n'))[0]"
    deleted_count_sql = "aggregate(deleted_runs, 0L, (total, run) -> total + run.last_line - run.first_line + 1)"
    return annotated.withColumns(
        {
            "text": F.expr(f"IF(deleted_runs IS NULL, text, {remaining_text_sql})"),
            "deleted_runs": F.expr(
                f"coalesce(deleted_runs, CAST(array() AS {_RUNS_TYPE}))"
            ),
            "n_deleted_lines": F.expr(f"coalesce({deleted_count_sql}, 0)"),
        }
    )
