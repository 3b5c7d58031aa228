"""Line deduplication by an exact set-similarity join, using only DataFrame operations.

Each line is represented as a token set sorted by ascending frequency. Similar lines must share a token early in that
order, so only the prefixes are joined (prefix filtering). The length, positional and bitmap filters run inside the
join, and the few remaining candidate pairs are verified against their actual tokens.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008), and Sandes, Teodoro
and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations" (2017).
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.llm.corpus import (
    estimate_size_bytes,
    row_key,
    repartition_if_small,
    null_as_empty,
)
from latebird.operators.joins import lookup
from latebird.sources.storage import materialize, materialize_steps

# Tokens are counted in hash slots replicated to every task. Collisions can slow the join but never lose a match.
_INPUT_BYTES_PER_SLOT = 1 << 12
_MIN_SLOTS, _MAX_SLOTS = 1 << 14, 1 << 22
_MAX_FREQUENCY_LEVEL = 127

# Lines whose prefixes end in the same tokens form a cluster, and are first compared with some of its earliest lines.
_MIN_CLUSTER_LINES = 4
_MAX_REPRESENTATIVES = 256

_OTHER_WHITESPACE = "\t\v\f\r"
_REMAINING_TOKENS_SQL = "least(a.size - a.position, b.size - b.position)"


def _length_bucket_sql(size: str) -> str:
    """Return SQL that buckets sizes within a factor of about 1.5. In the join key, it prunes most pairs per token."""
    return f"int(2.5D * ln({size}))"


@dataclass(frozen=True)
class _JaccardBounds:
    """Builds SQL bounds and filters for a Jaccard similarity threshold of ``percent``, using integer arithmetic."""

    percent: int

    def spare(self, size: str) -> str:
        """Return the number of extra prefix tokens for long lines. The required overlap grows by the same amount."""
        return f"({size} * {self.percent} DIV 5000)"

    def probing_prefix(self, size: str) -> str:
        """Return the prefix length that guarantees overlap with any similar set."""
        return f"({size} * {100 - self.percent} DIV 100 + 1 + {self.spare(size)})"

    def indexing_prefix(self, size: str) -> str:
        """Return the prefix length that guarantees overlap with any similar set of equal or greater size."""
        return f"({size} * {100 - self.percent} DIV {100 + self.percent} + 1 + {self.spare(size)})"

    def partner_classes(self) -> str:
        """Return the length buckets of the sets that can match an indexed set on its token at ``position``."""
        min_size = f"if(is_removed, (size * {self.percent} + 99) DIV 100, size)"
        positional_bound = f"(size - position + {self.spare('size')}) * {100 + self.percent} DIV {self.percent} - size"
        max_size = f"greatest(least(size * 100 DIV {self.percent}, {positional_bound}), {min_size})"
        return (
            f"sequence({_length_bucket_sql(min_size)}, {_length_bucket_sql(max_size)})"
        )

    def overlap_suffices(self, overlap: str) -> str:
        return (
            f"({overlap}) * {100 + self.percent} >= (a.size + b.size) * {self.percent}"
        )

    def may_match(self) -> str:
        """Return the bitmap and length filters. Each differing bit implies a token present in only one set."""
        bitmap_filter = f"bit_count(a.bitmap ^ b.bitmap) * {100 + self.percent} <= (a.size + b.size) * {100 - self.percent}"
        return f"{bitmap_filter} AND least(a.size, b.size) * 100 >= greatest(a.size, b.size) * {self.percent}"

    def match(self) -> str:
        """Return the exact similarity predicate on the tokens of two lines."""
        intersection = (
            "array_remove(array_intersect(split(a.line, ' '), split(b.line, ' ')), '')"
        )
        return self.overlap_suffices(f"bigint(size({intersection}))")

    def enough_tokens_left(self) -> str:
        """Return the positional filter."""
        return self.overlap_suffices(
            f"{_REMAINING_TOKENS_SQL} + {self.spare('least(a.size, b.size)')}"
        )


def _normalize_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace other than line feeds with spaces."""
    has_other_whitespace = reduce(or_, map(text.contains, _OTHER_WHITESPACE))
    return F.when(
        has_other_whitespace, F.regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(text)


def _compute_log_frequencies(docs: DataFrame, n_slots: int) -> Column:
    """Return an array of log token frequencies by hash slot. The empty token's slot gets the maximum level."""
    counts = (
        docs.selectExpr(r"explode(split(replace(text, '\n', ' '), ' ')) AS token")
        .groupBy(F.expr(f"hash(token) & {n_slots - 1} AS id"))
        .count()
    )
    log_count = f"least(int(3 * log2(coalesce(count, 1))), {_MAX_FREQUENCY_LEVEL})"
    level = f"if(id = hash('') & {n_slots - 1}, {_MAX_FREQUENCY_LEVEL}, {log_count}) AS level"
    all_slots = (
        docs.sparkSession.range(n_slots)
        .selectExpr("int(id) AS id")
        .join(counts, "id", "left")
    )
    return materialize(
        all_slots.selectExpr(
            f"sort_array(collect_list(struct(id, {level}))).level AS levels"
        )
    ).scalar()


def _sort_key_sql(token: str, level: str) -> str:
    """Pack a token's frequency level and hash into a sort key. Longer tokens in a slot tend to be rarer, so sort first."""
    return f"shiftleft(bigint({level} - octet_length({token})), 56) | shiftrightunsigned(xxhash64({token}), 8)"


def _build_token_sets(docs: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Return ``id, size, bitmap, prefix`` and the first occurrence (``place``) of each distinct non-empty token set."""
    n_slots = min(
        max(
            1 << (estimate_size_bytes(docs) // _INPUT_BYTES_PER_SLOT).bit_length(),
            _MIN_SLOTS,
        ),
        _MAX_SLOTS,
    )
    docs = repartition_if_small(docs)
    sort_key = _sort_key_sql("token", f"rarities[hash(token) & {n_slots - 1}]")
    # Non-nullable keys let Spark sort them as primitives.
    sort_keys = f"transform(split(line, ' '), token -> coalesce({sort_key}, 0L))"
    empty_key = _sort_key_sql("''", str(_MAX_FREQUENCY_LEVEL))
    token_sets = (
        docs.select(row_key(), "text")
        .select(
            "row_key",
            F.posexplode(F.split(_normalize_whitespace(F.col("text")), "\n")).alias(
                "no", "line"
            ),
        )
        .withColumn("rarities", _compute_log_frequencies(docs, n_slots))
        # The array is referenced only once, so Spark collapses the two projections and never copies it into a row.
        .selectExpr(
            "struct(row_key, no) AS place",
            f"sort_array(array_except({sort_keys}, array({empty_key}))) AS tokens",
        )
        .withColumn("size", F.size("tokens").cast("long"))
        .selectExpr(
            "place",
            "size",
            "xxhash64(tokens) AS content",
            "aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, token & 63)) AS bitmap",
            f"transform(slice(tokens, 1, int({bounds.probing_prefix('size')})), token -> hash(token)) AS prefix",
        )
        .groupBy("content", "bitmap")
        .agg(F.min(F.struct("place", "size", "prefix")).alias("first"))
    )
    return token_sets.select(
        F.monotonically_increasing_id().alias("id"), "bitmap", "first.*"
    ).filter("size > 0")


def _with_text(ids: DataFrame, token_sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``id, place, size, bitmap, line`` for the given token set ids, re-reading their lines from ``docs``."""
    selected_sets = lookup(token_sets, materialize(ids.distinct()), ["id"], "left_semi")
    sets_by_doc = selected_sets.groupBy("place.row_key").agg(
        F.expr("collect_list(struct(id, place.no, size, bitmap)) AS wanted")
    )
    fields = "struct(set.id, struct(row_key, set.no) AS place, set.size, set.bitmap, lines[set.no] AS line)"
    return materialize(
        lookup(
            docs.select(row_key(), "text"),
            materialize(sets_by_doc),
            ["row_key"],
            "inner",
        )
        # Wrap the split in a generator so it is evaluated once per document rather than once per selected line.
        .select(
            "row_key",
            "wanted",
            F.explode(F.array(F.split("text", "\n"))).alias("lines"),
        )
        .selectExpr(f"inline(transform(wanted, set -> {fields}))")
        .dropDuplicates(["id"])
        .withColumn("line", _normalize_whitespace(F.col("line")))
    )


def _find_cluster_matches(
    token_sets: DataFrame, docs: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return ids of lines matching an earlier cluster representative, avoiding an all-pairs join of near-duplicates."""
    end_indices = ("size(prefix) - 1", "int((size(prefix) - 1) * 0.7D)")
    cluster_keys = ", ".join(
        f"xxhash64(get(prefix, {end} - 1), prefix[{end}])" for end in end_indices
    )
    keyed_sets = token_sets.selectExpr(
        "id", f"explode(array_distinct(array({cluster_keys}))) AS mark"
    )
    clusters = materialize(
        keyed_sets.groupBy("mark")
        .count()
        .filter(F.col("count") >= _MIN_CLUSTER_LINES)
        .select("mark")
    )
    members = materialize(lookup(keyed_sets, clusters, ["mark"], "left_semi"))
    lines = materialize(
        members.join(_with_text(members.select("id"), token_sets, docs), "id")
    )
    earliest = F.min(F.struct("place", "size", "bitmap", "line")).alias("earliest")
    representatives = (
        lines.groupBy("mark", F.pmod(F.hash("place"), _MAX_REPRESENTATIVES))
        .agg(earliest)
        .select("mark", "earliest.*")
    )
    condition = F.expr(
        f"a.mark = b.mark AND a.place > b.place AND {bounds.may_match()} AND {bounds.match()}"
    )
    return (
        lines.alias("a")
        .join(materialize(representatives).alias("b"), condition, "left_semi")
        .select("id")
        .distinct()
    )


def _find_candidate_pairs(
    token_sets: DataFrame, removed_ids: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return the ``one, other`` id pairs that pass the filters, unless the later line is already in ``removed_ids``.

    Each set probes for sets of equal or smaller size, so a shorter prefix can be indexed. Removed sets do not probe,
    so their full prefix is indexed to match sets of any size from later documents.
    """
    flagged = lookup(
        token_sets, removed_ids.withColumn("is_removed", F.lit(True)), ["id"]
    )
    doc_id = f"coalesce(place.row_key.doc_id, {-(2**63)})"
    probes = (
        flagged.filter("is_removed IS NULL")
        .selectExpr("*", f"{doc_id} AS doc", f"{_length_bucket_sql('size')} AS class")
        .selectExpr("*", "posexplode(prefix) AS (position, token)")
    )
    index_prefix = f"if(is_removed, prefix, slice(prefix, 1, int({bounds.indexing_prefix('size')})))"
    index = (
        flagged.selectExpr("*", f"if(is_removed, {doc_id}, NULL) AS doc")
        .selectExpr("*", f"posexplode({index_prefix}) AS (position, token)")
        .selectExpr("*", f"explode({bounds.partner_classes()}) AS class")
    )
    posting_columns = (
        "id",
        "size",
        "bitmap",
        "doc",
        "position",
        "hash(token, class) AS key",
    )
    order_filter = "if(b.doc IS NULL, a.size > b.size OR a.size = b.size AND a.id > b.id, a.doc >= b.doc)"
    condition = f"a.key = b.key AND {bounds.may_match()} AND {order_filter} AND {bounds.enough_tokens_left()}"
    return (
        probes.selectExpr(*posting_columns)
        .alias("a")
        .join(index.selectExpr(*posting_columns).alias("b"), F.expr(condition))
        .selectExpr(
            "a.id AS one",
            "b.id AS other",
            "a.size AS a_size",
            "b.size AS b_size",
            f"{_REMAINING_TOKENS_SQL} AS rest",
        )
        .groupBy("one", "other", "a_size", "b_size")
        .agg(F.count("*").alias("shared"), F.min("rest").alias("rest"))
        .selectExpr("*", "struct(a_size AS size) AS a", "struct(b_size AS size) AS b")
        .filter(
            f"shared > {bounds.spare('least(a.size, b.size)')} AND {bounds.overlap_suffices('shared + rest - 1')}"
        )
        .select("one", "other")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, token_sets: DataFrame, docs: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return the ``id`` of the later line in each pair that meets the similarity threshold."""
    pairs = materialize(pairs)
    lines = _with_text(
        pairs.select(F.explode(F.array("one", "other")).alias("id")), token_sets, docs
    )
    return (
        pairs.join(lines.alias("a"), F.expr("one = a.id"))
        .join(lines.alias("b"), F.expr(f"other = b.id AND {bounds.match()}"))
        .selectExpr("if(a.place > b.place, one, other) AS id")
        .distinct()
    )


def _find_lines_to_keep(docs: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Return, per ``row_key``, the line numbers of non-blank lines that match no earlier line."""
    spark = docs.sparkSession
    token_sets = materialize(_build_token_sets(docs, bounds))
    cluster_matches = materialize_steps(
        spark, lambda: _find_cluster_matches(token_sets, docs, bounds)
    )
    pair_matches = materialize(
        _verify_candidate_pairs(
            _find_candidate_pairs(token_sets, cluster_matches, bounds),
            token_sets,
            docs,
            bounds,
        )
    )
    kept_lines = lookup(
        token_sets.select("id", "place.*"),
        cluster_matches.union(pair_matches),
        ["id"],
        "left_anti",
    )
    # Repartition first: all rows are distinct, so map-side aggregation would only add a sort.
    return (
        kept_lines.repartition("row_key")
        .groupBy("row_key")
        .agg(F.collect_list("no").alias("kept"))
    )


def dedup_lines(docs: DataFrame, min_percent: int = 80) -> DataFrame:
    """Remove near-duplicate lines, returning ``doc_id, text, n_lines, n_removed`` for each ``(doc_id, text)`` row.

    Text is split on line feeds and tokenized on ASCII whitespace. A line is removed if the Jaccard similarity
    between its token set and that of any earlier line, removed or not, is at least ``min_percent``. Lines are
    ordered by ``doc_id`` (nulls first), then document text hash, then line number. Lines are compared in full
    regardless of length, and blank lines are always kept. Null text is treated as empty, and empty text has no
    lines. Rows with the same id and text are treated as one document and each get the same result.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    docs = docs.select("doc_id", null_as_empty())
    kept_lines = materialize_steps(
        docs.sparkSession,
        lambda: _find_lines_to_keep(docs, _JaccardBounds(min_percent)),
    )
    is_blank = f"btrim(lines[no], ' {_OTHER_WHITESPACE}') = ''"
    blank_lines = f"filter(array_except(sequence(0, size(lines) - 1), coalesce(kept, array())), no -> {is_blank})"
    return (
        lookup(docs.select(row_key(), "text"), kept_lines, ["row_key"])
        .select("row_key.doc_id", "text", "kept", F.split("text", "\n").alias("lines"))
        .withColumn(
            "kept",
            F.expr(f"sort_array(concat(coalesce(kept, array()), {blank_lines}))"),
        )
        .selectExpr(
            "doc_id",
            r"if(size(kept) = size(lines), text, concat_ws('\n', transform(kept, no -> lines[no]))) AS text",
            "bigint(if(text = '', 0, size(lines))) AS n_lines",
            "bigint(size(lines) - size(kept)) AS n_removed",
        )
    )
