"""Finding secrets, and telling real ones from examples by who holds them across the corpus.

A credential that works belongs to one owner. A value that many owners have in many repositories
was copied from a manual or a template. Only hashes of values are stored or shuffled, and all of
it is DataFrame functions.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sitebook.functions.sql import exprs
from sitebook.llm.expressions import gaps, let, literal, merge_spans, substrings
from sitebook.llm.tables import join_by_text_key, materialize, text_key
from sitebook.operators.joins import lookup_join


class SecretDetector(NamedTuple):
    """A pattern that ends with its only group, the value, and the value's `shortest` length."""

    name: str
    pattern: str
    shortest: int


# Always reported, whoever holds them.
BASE_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretDetector("access", "(AKIA[A-Z0-9]{12,})", 16),
    SecretDetector("hex", "([0-9a-f]{32,})", 32),
)
# Any long run that mixes digits and both cases. Its form alone proves little, so it is not
# reported where it is widely copied, nor where a base kind has the same value.
OPAQUE_TOKEN_DETECTOR = SecretDetector(
    "opaque",
    r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*?\d)(?=[\w-]*?[A-Z])(?=[\w-]*?[a-z])([\w-]+)",
    24,
)
DETECTORS = (*BASE_DETECTORS, OPAQUE_TOKEN_DETECTOR)

# Values that say of themselves that they are not real. That is a hint, and decides nothing.
_PLACEHOLDER_PATTERN = r"(?i)example|change_?me|placeholder|your[_-]|dummy|(.)\1{7}"


@dataclass(frozen=True)
class OwnershipConfig:
    """SQL expressions for where a document lies, and how far an example must have spread."""

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 5
    example_owners: int = 3


def scan_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Add `secrets`: what each `text` holds, ordered by start and then as in `KINDS`.

    Each has its `kind`, the `start` and exclusive `end` of the match in code points, the
    `value_start`, the `n_repositories` and `n_owners` that hold this value anywhere, and a
    `verdict`: 'example' if it is widely copied, 'live' if one owner has it, and otherwise 'shared'.
    `placeholder` tells a reader whether the value looks like one. Matches are leftmost and do not
    overlap within a kind; one whose value is too short still uses up its text.

    Deduplication removes the very copies that make an example. For `docs` that have been through
    it, give the `corpus` that they came from, and its holders count too.

    Every row is returned, also with a null or repeated id, and texts of any length are read
    whole. A null text holds nothing, and an empty table stays empty. All null owners count as one
    owner, and likewise repositories. Other columns pass through, except one named `secrets`.
    """
    place = (
        f"STRING({ownership.repository}) AS repository",
        f"STRING({ownership.owner}) AS owner",
    )
    evidence = candidates = _extract_candidates(docs, "length", *place)
    if corpus is not None:
        evidence = candidates.unionByName(_extract_candidates(corpus, "length", *place))
    judged = lookup_join(
        _locate_matches(candidates),
        _count_value_spread(evidence, ownership),
        "digest",
        "inner",
    )
    names = ", ".join(literal(kind.name) for kind in DETECTORS)
    secret = f"""struct(
        array({names})[s.kind] AS kind, s.start AS start, s.end AS end,
        s.value_start AS value_start,
        s.n_repositories AS n_repositories, s.n_owners AS n_owners, s.verdict AS verdict,
        s.placeholder AS placeholder
    )"""
    fields = (
        "start, kind, end, value_start, n_repositories, n_owners, verdict, placeholder"
    )
    gathered = f"collect_list(struct({fields}))"
    found = (
        judged.where(
            f"kind < {len(BASE_DETECTORS)} OR verdict != 'example' AND NOT known_here"
        )
        .groupBy("text_key")
        .agg(*exprs(f"transform(sort_array({gathered}), s -> {secret}) AS secrets"))
    )
    scanned = join_by_text_key(docs, materialize(found), "secrets")
    return scanned.withColumn("secrets", expr("coalesce(secrets, array())"))


def redact_secrets(scanned: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace the values of the `secrets` in each `text` by `mask`, except for examples.

    Secrets that overlap or touch get one mask. Texts without any, null included, stay as they are.
    """
    rest = gaps(merge_spans("_real.value_start", "_real.end"), "length(text)")
    masked = f"IF(size(_real) = 0, text, concat_ws({literal(mask)}, {substrings('text', rest)}))"
    real = "filter(secrets, s -> s.verdict != 'example')"
    return scanned.withColumn("text", expr(let("_real", real, masked)))


def find_secret_byte_spans(docs: DataFrame) -> DataFrame:
    """The `start` and `end`, in bytes, of every match of any kind, by `tables.text_key`.

    A step that cuts texts before they are scanned must not split these: a value that has lost its
    keyword or some of its length is no longer found.
    """
    return _locate_matches(_extract_candidates(docs, "octet_length")).select(
        "text_key", "start", "end"
    )


def _extract_candidates(docs: DataFrame, measure: str, *columns: str) -> DataFrame:
    """One row per match, placed by the SQL function `measure`, with `columns` of its document."""
    matches = ", ".join(
        _detector_matches_expr(place, kind, measure)
        for place, kind in enumerate(DETECTORS)
    )
    key = text_key(docs).alias("text_key")
    return materialize(docs.select(key, *exprs(*columns, f"inline(concat({matches}))")))


def _detector_matches_expr(place: int, kind: SecretDetector, measure: str) -> str:
    """A kind's matches in `text`. Each knows its size, and the gap since the match before."""
    pattern = literal(kind.pattern)
    lengths = f"""zip_with(
        slice(split(text, {pattern}), 1, size(_values)), regexp_extract_all(text, {pattern}, 0),
        (before, whole) -> struct({measure}(before) AS before, {measure}(whole) AS whole)
    )"""
    described = f"""transform(_values, (value, i) -> struct(
        {place} AS kind, i AS ordinal,
        _lengths[i].before AS gap, _lengths[i].whole AS size, length(value) AS value_size,
        IF(length(value) >= {kind.shortest}, unhex(sha2(value, 256)), NULL) AS digest,
        value RLIKE {literal(_PLACEHOLDER_PATTERN)} AS placeholder
    ))"""
    measured = let("_lengths", f"IF(size(_values) > 0, {lengths}, NULL)", described)
    return let("_values", f"regexp_extract_all(text, {pattern}, 1)", measured)


def _locate_matches(candidates: DataFrame) -> DataFrame:
    """The long enough matches of each distinct text, with their places."""
    end = "INT(sum(gap + size) OVER (PARTITION BY text_key, kind ORDER BY ordinal))"
    known = f"min(kind) OVER (PARTITION BY text_key, end) < {len(BASE_DETECTORS)} AS known_here"
    return (
        candidates.select(
            "text_key", "kind", "ordinal", "gap", "size", "value_size", "digest"
        )
        .distinct()
        .repartition("text_key")
        .selectExpr("*", f"{end} AS end")
        .where("digest IS NOT NULL")
        .selectExpr(
            "*", "end - size AS start", "end - value_size AS value_start", known
        )
    )


def _count_value_spread(candidates: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """How widely each value is held. Counting level by level keeps a common value off one task."""
    copied = (
        f"n_owners >= {ownership.example_owners} "
        f"AND n_repositories >= {ownership.example_repositories}"
    )
    verdict = f"IF({copied}, 'example', IF(n_owners = 1, 'live', 'shared'))"
    return (
        candidates.where("digest IS NOT NULL")
        .select("digest", "placeholder", "owner", "repository")
        .distinct()
        .groupBy("digest", "placeholder", "owner")
        .agg(*exprs("count(*) AS n_repositories"))
        .groupBy("digest", "placeholder")
        .agg(*exprs("sum(n_repositories) AS n_repositories", "count(*) AS n_owners"))
        .selectExpr("*", f"{verdict} AS verdict")
    )
