"""Allowing and blocking URLs by lists of any length, without joining the pages to them.

Each URL is spelled out as the few rules that could fit it. Those keys, over all pages, are the
universe of a Bloom filter cascade, which then tells exactly and in place which of them are listed.

A real list has paths of every length. So that not every prefix of every URL becomes a key, URLs are
first sifted by stems: a rule's stem is its host, and its path cut to a power of two. A stem that is
wrongly let through only adds keys to the universe.
"""

import string
from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from sitebook.llm.arrays import Ragged, lengths_to_offsets
from sitebook.llm.bloom import BloomFilterCascade, build_cascade, build_prefilter
from sitebook.llm.tables import materialize, materialize_with_count
from sitebook.llm.workers import Chunks, map_batches

VERDICTS = ("allow", "block")
# Bounds the broadcast filters to about 60 MB. A longer list is applied in several passes.
RULES_PER_PASS = 4_000_000

_PREFIX_LENGTH_EXPR = "IF(path = '', 0, shiftleft(1, length(bin(length(path))) - 1))"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """For each row's `url`: `page_id`, `host`, `path`, the deciding `rule` and the `verdict`.

    The host follows the first `://` up to `/`, `?` or `#`, with A-Z lower-cased, and the path
    goes on up to `?` or `#`. A rule (`verdict`, `host`, `path`) fits its host and all subdomains
    if the path starts with its own. The longest rule wins; ties go to the longer host, then to
    block. Where none fits, `rule` is null and the verdict is `default`.

    A URL that is null or has no `://` has an empty host and path, and fits no rule. URLs of any
    length are read whole. Every row is judged, also with a null or repeated id. A rule with a null
    path fits every path; one without a host or a known verdict fits nothing. An empty table stays
    empty, and without rules every verdict is `default`. Other columns are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default is one of {VERDICTS}, not {default!r}")
    listed, count = materialize_with_count(
        rules.selectExpr(
            "verdict", f"{_ascii_lower('host')} AS host", "coalesce(path, '') AS path"
        )
        .where(
            f"verdict IN {VERDICTS} AND host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')"
        )
        .selectExpr(
            "concat(verdict, ' ', host, path) AS key",
            f"concat(host, left(path, {_PREFIX_LENGTH_EXPR})) AS stem",
            "size(split(host, '[.]')) AS labels",
            "length(path) AS length",
        )
    )
    host, path = (
        f"coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {n}), '')"
        for n in (1, 2)
    )
    urls = pages.selectExpr(
        "page_id",
        f"{_ascii_lower(host)} AS host",
        f"{path} AS path",
        "CAST(array() AS ARRAY<STRING>) AS fitting",
    )
    passes = -(-count // RULES_PER_PASS)
    for number in range(passes):
        part = listed.where(f"pmod(xxhash64(key), {passes}) = {number}")
        urls = _append_matching_keys(materialize(urls) if number else urls, part)
    ranked = """transform(
        transform(fitting, key -> split(key, ' ', 2)),
        key -> struct(
            length(key[1]), length(substring_index(key[1], '/', 1)),
            key[0] AS verdict, key[1] AS rule
        )
    )"""
    return urls.selectExpr("*", f"array_max({ranked}) AS best").selectExpr(
        "page_id",
        "host",
        "path",
        "best.rule",
        f"coalesce(best.verdict, '{default}') AS verdict",
    )


def _append_matching_keys(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """Append the listed keys that fit each URL to its `fitting`."""
    # Either set is bounded by the characters of the longest rule, however many rules there are.
    sizes = listed.selectExpr("collect_set(labels)", "collect_set(length)", "count(*)")
    labels, lengths, count = sizes.first()
    if count == 0:
        return urls
    sieve = build_prefilter(listed.selectExpr("stem AS key"), count)
    stemmed = _probe_cascade(
        urls.selectExpr("*", f"{_candidate_prefixes(labels, lengths)} AS keys"), sieve
    )
    keyed = stemmed.selectExpr(
        *urls.columns, f"{_candidate_rule_keys('keys', lengths)} AS keys"
    )
    most_keys = urls.count() * len(VERDICTS) * len(labels) * len(lengths)
    cascade = build_cascade(listed, keyed.selectExpr("explode(keys) AS key"), most_keys)
    probed = _probe_cascade(keyed, cascade)
    return probed.selectExpr(
        "page_id", "host", "path", "concat(fitting, keys) AS fitting"
    )


def _candidate_prefixes(labels: Iterable[int], lengths: Iterable[int]) -> str:
    """The stems that fit a URL, for rules with those numbers of labels and lengths of path."""
    hosts = f"array_distinct(transform({_int_array_literal(labels)}, n -> substring_index(host, '.', -n)))"
    powers = _int_array_literal({(1 << length.bit_length()) // 2 for length in lengths})
    starts = f"transform(filter({powers}, n -> n <= length(path)), n -> left(path, n))"
    return f"flatten(transform({hosts}, name -> transform({starts}, start -> name || start)))"


def _candidate_rule_keys(stems: str, lengths: Iterable[int]) -> str:
    """The keys of all rules of those lengths that fit a URL and have one of its `stems`."""
    name = "substring_index(stem, '/', 1)"
    spans = f"""transform({stems}, stem -> struct(
        {name} AS name, length(stem) - length({name}) AS cut, length(path) AS whole
    ))"""
    within = "n >= s.cut AND n < greatest(2L * s.cut, 1) AND n <= s.whole"
    keys = ", ".join(
        f"concat('{verdict} ', s.name, left(path, n))" for verdict in VERDICTS
    )
    of_stem = f"flatten(transform(filter({_int_array_literal(lengths)}, n -> {within}), n -> array({keys})))"
    return f"flatten(transform({spans}, s -> {of_stem}))"


def _int_array_literal(values: Iterable[int]) -> str:
    """An array that is a single constant of the plan, whatever its size."""
    return f"CAST(split('{' '.join(map(str, sorted(values)))}', ' ') AS ARRAY<INT>)"


def _probe_cascade(keyed: DataFrame, cascade: BloomFilterCascade) -> DataFrame:
    """Keep those of each row's `keys`, its last column, that the cascade holds."""
    shared = keyed.sparkSession.sparkContext.broadcast(cascade)
    return map_batches(keyed, partial(_filter_batch_keys, shared), keyed.schema)


def _filter_batch_keys(cascade: Broadcast, batch: pa.RecordBatch) -> Chunks:
    keys = batch["keys"].flatten()
    distinct = keys.dictionary_encode()
    listed = cascade.value.holds(distinct.dictionary)[distinct.indices.to_numpy()]
    offsets = lengths_to_offsets(listed)[
        lengths_to_offsets(batch["keys"].value_lengths().to_numpy())
    ]
    yield *batch.columns[:-1], Ragged(keys.filter(listed), offsets).to_list()


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
