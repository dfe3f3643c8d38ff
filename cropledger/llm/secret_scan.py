"""Secret detection: a high-recall regex extracts candidates and a random forest classifies them.

The forest is trained on labelled findings and exported as one SQL expression per tree, so a scan
uses only built-in functions and the model can be stored as plain text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    xxhash64,
    zip_with,
)

from cropledger.execution import cached, with_column_no_pushdown
from cropledger.llm.frames import (
    ascii_lower,
    with_join_hint,
    or_empty,
    materialize,
    get_unique_column_name,
)
from cropledger.sources.filesystem import FileSystem

MAX_TRAINING_ROWS = 100_000
CONTEXT_CHARS = 40

# A long run of key characters, excluding plain words.
_KEY_CHARACTER = r"[A-Za-z0-9+/_-]"
_LONG_TOKEN = (
    rf"(?<!{_KEY_CHARACTER})(?={_KEY_CHARACTER}{{16}})(?![A-Z]?[a-z]++(?!{_KEY_CHARACTER}))"
    rf"{_KEY_CHARACTER}++(?:\.{_KEY_CHARACTER}{{16,}}+){{0,4}}(?:={{1,2}}+(?![\w\"']))?"
)
_PASSWORD_KEYWORDS = "pass|passwd|password|passphrase|pwd"
# A quoted value after a password keyword. It may contain spaces.
_QUOTED_PASSWORD = (
    rf"""(?<=["'])(?<=(?i:{_PASSWORD_KEYWORDS})["']?\s{{0,8}}[:=][=>]?\s{{0,8}}["'])"""
    r"""[^"'\n]{6,200}+(?=["'])"""
)
# The password in a URL of the form scheme://user:password@host.
_URL_PASSWORD = r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/@]{2,}+(?=@)"
# A value after "=" or "=>", after ":" if quoted or containing a digit, or after a credential flag.
_ASSIGNED_VALUE = (
    r"""(?<![.,!?]\s)(?=[^\s"'=>][^\s"',;]{5})"""
    r"""(?:(?<==>?\s{0,8}["']?)|(?<=:\s{0,8}["'])|(?<=:\s)(?=\S{0,40}[0-9])"""
    rf"""|(?<=-(?:{_PASSWORD_KEYWORDS}|secret|token|key)\s["']?))(?![a-z+]++://)[^\s"',;]++"""
)
_CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9])(?:{_QUOTED_PASSWORD}|{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"

# Candidates end at least six characters apart, which bounds how many a context window can span.
_CONTEXT_NEIGHBOURS = CONTEXT_CHARS // 6 + 1

# Words commonly found in identifiers, placeholders and paths.
COMMON_WORDS = tuple("""
    access account action admin and api app application auth base buffer build cache change check
    class client code config connection content context controller count create current data
    database date default delete dev docs dummy element enter env error event example factory false
    field file first for format from get goes group handler header here home host image index info
    input insert instance item key last length level lib list load local log main manager max
    message method min mode model module name new none not null number object option output page
    parse password path placeholder port private process project property provider public query
    read redacted replace request resource response result sample secret server service session set
    settings size source src start state static status string system table test text the this time
    timeout token true type update url user util value version view with write your
    """.split())

# Prefixes of JWTs and of API keys for widely used services.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "eyJ",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

_PROXIMITY_SUFFIX = r"[^\n]{0,12}$"
_SECRET_WORDS = rf"(?i)({_PASSWORD_KEYWORDS}|secret|token|key|credentials?|bearer|auth)(?-i:(?![a-z]))"
_BENIGN_WORDS = (
    r"(?i)(sha\d|md5|commit|checksum|digest|hash|etag|uuid|[\W_]id\b|version|public)"
)
_SAMPLE_WORDS = "(?i)(example|sample|dummy|placeholder|fake)"
_SAMPLE_PATH = r"(?i)(test|example|sample|fixture|docs?/|readme|\.md$|lock)"
_SETTINGS_PATH = (
    r"(?i)(\.env|config|settings|secret|credential|deploy|\.ya?ml$|\.properties$)"
)


@dataclass(frozen=True)
class SecretModel:
    """A trained classifier: the feature dictionary and one SQL prediction expression per tree."""

    dictionary: tuple[str, ...]
    trees: tuple[str, ...]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file so that scans can reuse it without retraining."""
        FileSystem(spark, path).create_text(path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SecretModel:
        """Load a saved model. Its trees are executed as SQL, so only load trusted files."""
        fields = json.loads(FileSystem(spark, path).read_text(path))
        return cls(tuple(fields["dictionary"]), tuple(fields["trees"]))


def find_candidates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Return one row per potential secret. These rows can be hand-labelled to train the model.

    Output columns are ``doc_id``, ``text_hash``, ``path``, ``start`` (a 0-based code point offset),
    ``candidate``, and its ``before`` and ``after`` context. Null or empty texts yield no rows, a
    missing path becomes an empty string, and rows are deduplicated on id, path and text. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    path = or_empty(docs[path_col]) if path_col else lit("")
    texts = docs.select(
        docs[id_col].alias("doc_id"), path.alias("path"), docs[text_col].alias("text")
    )

    def add_context(candidate: Column, index: Column) -> Column:
        """Add context, including other candidates, since a long secret name usually matches too."""
        gap = get("gaps", index)
        n_preceding = least(index, lit(_CONTEXT_NEIGHBOURS))
        preceding = array_join(
            F.slice("stretches", index - n_preceding + 1, n_preceding), ""
        )
        following = array_join(F.slice("stretches", index + 2, _CONTEXT_NEIGHBOURS), "")
        return struct(
            index.alias("number"),
            (F.length(gap) + F.length(candidate)).alias("advance"),
            candidate.alias("candidate"),
            right(concat(preceding, gap), lit(CONTEXT_CHARS)).alias("before"),
            left(following, lit(CONTEXT_CHARS)).alias("after"),
        )

    doc_key_cols = ["doc_id", "text_hash", "path"]
    end_offset = F.sum("advance").over(
        Window.partitionBy(*doc_key_cols).orderBy("number")
    )
    return (
        with_column_no_pushdown(
            texts, "found", regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
        )
        .filter(size("found") > 0)
        .withColumns(
            {"gaps": split("text", _CANDIDATE_PATTERN), "text_hash": xxhash64("text")}
        )
        .withColumn(
            "stretches", zip_with("gaps", "found", lambda a, b: concat_ws("", a, b))
        )
        .select(*doc_key_cols, inline(transform("found", add_context)))
        .distinct()
        .withColumn("start", end_offset - F.length("candidate"))
        .select(*doc_key_cols, "start", "candidate", "before", "after")
    )


def _build_features(dictionary: tuple[str, ...]) -> dict[str, Column]:
    """Build numeric feature columns from ``candidate``, ``before``, ``after`` and ``path``."""
    candidate, before, after, path = map(
        or_empty, ("candidate", "before", "after", "path")
    )
    length = greatest(F.length(candidate), lit(1))
    char_classes = translate(
        regexp_replace(candidate, "[^A-Za-z0-9]", "-"),
        ascii_lowercase + ascii_uppercase + digits,
        "a" * 26 + "A" * 26 + "0" * 10,
    )
    words = regexp_extract_all(candidate, lit("[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 0)
    dictionary_words = F.filter(words, lambda word: ascii_lower(word).isin(*dictionary))

    def match_ratio(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern)) / length

    features = {
        "length": length,
        "kind_changes": match_ratio(char_classes, r"(.)(?!\1|$)"),
        "letter_digit_changes": match_ratio(char_classes, "[aA](?=0)|0(?=[aA])"),
        "case_changes": match_ratio(char_classes, "a(?=A)|A(?=a)"),
        "repeated_characters": match_ratio(candidate, r"(.)(?=\1)"),
        "digits": match_ratio(char_classes, "0"),
        "separators": match_ratio(char_classes, "-"),
        "dictionary_coverage": F.length(array_join(dictionary_words, "")) / length,
        "sample_path": path.rlike(_SAMPLE_PATH),
        "settings_path": path.rlike(_SETTINGS_PATH),
        "secret_word_before": before.rlike(_SECRET_WORDS + _PROXIMITY_SUFFIX),
        "harmless_word_before": before.rlike(_BENIGN_WORDS + _PROXIMITY_SUFFIX),
        "sample_word_near": concat_ws(" ", before, after).rlike(_SAMPLE_WORDS),
        "assigned": before.rlike(r"""[=:>]\s*["']?$"""),
        "quoted": before.rlike("""["']$"""),
        "password_word_before": before.rlike(rf"(?i:{_PASSWORD_KEYWORDS})\W*$"),
        "key_prefix": candidate.rlike(f"^({'|'.join(KEY_PREFIXES)})"),
        "code_marks": candidate.rlike(r"^[$%<{]|[(\[]|^[A-Za-z_]+\.[a-z_.]+$"),
        "in_address": before.rlike(r"[/?&][^\s\"']*$|\w\.$"),
        "login_in_address": before.rlike(r"://[^\s/]*:$") & after.startswith("@"),
        "encoded_data": before.endswith("base64,") | candidate.rlike(r"^sha\d+-"),
    }
    return {name: value.cast("double").alias(name) for name, value in features.items()}


def _tree_to_sql(nodes: Iterator[re.Match], feature_names: list[str]) -> str:
    """Convert a tree's nodes, given in pre-order, to nested SQL ``if`` expressions."""
    node = next(nodes)
    if node["vote"]:
        return f"{node['vote']}D"
    condition = f"features.{feature_names[int(node['feature'])]} <= {node['limit']}D"
    return f"if({condition}, {_tree_to_sql(nodes, feature_names)}, {_tree_to_sql(nodes, feature_names)})"


def feature_vector(dictionary: tuple[str, ...]) -> Column:
    """Return a finding's features as an MLlib vector column."""
    return array_to_vector(array(*_build_features(dictionary).values())).alias(
        "features"
    )


def fit_forest(
    findings: DataFrame,
    dictionary: tuple[str, ...],
    n_trees: int,
    max_depth: int,
    max_rows: int,
) -> RandomForestClassificationModel:
    """Fit the MLlib random forest used by ``train_secret_model``."""
    sample = (
        findings.filter("is_secret IS NOT NULL")
        .orderBy(xxhash64("candidate", "before", "after", "path", "is_secret"))
        .limit(max_rows)
        .select(
            feature_vector(dictionary), col("is_secret").cast("double").alias("label")
        )
    )
    with cached(sample) as training_df:
        if training_df.select("label").distinct().count() < 2:
            raise ValueError("training needs both real secrets and false alarms")
        return RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            minInstancesPerNode=3,
            featureSubsetStrategy="onethird",
            seed=0,
        ).fit(training_df)


def forest_to_sql_model(
    forest: RandomForestClassificationModel, dictionary: tuple[str, ...]
) -> SecretModel:
    """Convert a forest fitted with ``dictionary`` to a SQL-based ``SecretModel``."""
    node_pattern = (
        r"If \(feature (?P<feature>\d+) <= (?P<limit>\S+)\)|Predict: (?P<vote>\S+)"
    )
    trees = (re.finditer(node_pattern, tree.toDebugString) for tree in forest.trees)
    feature_names = list(_build_features(dictionary))
    return SecretModel(
        dictionary, tuple(_tree_to_sql(nodes, feature_names) for nodes in trees)
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Iterable[str] = COMMON_WORDS,
    n_trees: int = 25,
    max_depth: int = 8,
    max_rows: int = MAX_TRAINING_ROWS,
) -> SecretModel:
    """Train a model on ``candidate``, ``before``, ``after``, ``path`` and a boolean ``is_secret``.

    Uses at most ``max_rows`` findings, sampled by hash. Unlabelled rows are skipped and null
    strings are treated as empty. Raises ``ValueError`` unless the sample contains both classes.
    """
    dictionary = tuple(sorted({word.lower() for word in dictionary}))
    return forest_to_sql_model(
        fit_forest(findings, dictionary, n_trees, max_depth, max_rows), dictionary
    )


def score_candidates(candidates: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``score``, the fraction of trees that classify the candidate as a secret."""
    votes = array(*map(expr, model.trees))
    # Sum with a lambda so that codegen does not compile the whole forest into one oversized method.
    score = aggregate(votes, lit(0.0), lambda acc, vote: acc + vote) / len(model.trees)
    features = struct(*_build_features(model.dictionary).values())
    features_df = with_column_no_pushdown(candidates, "features", features)
    return with_column_no_pushdown(features_df, "score", score).drop("features")


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``start``, ``length`` and ``score`` for each likely secret.

    The secret itself is not returned. Nulls and duplicates are handled as in ``find_candidates``.
    """
    return (
        score_candidates(find_candidates(docs, id_col, text_col, path_col), model)
        .filter(col("score") >= min_score)
        .selectExpr(
            "doc_id",
            "text_hash",
            "start",
            "bigint(length(candidate)) AS length",
            "score",
        )
    )


def redact_secrets(
    docs: DataFrame,
    secrets: DataFrame,
    replacement: str = "<secret>",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace each span reported by ``find_secrets``, leaving the rest of ``docs`` unchanged."""
    spans = sort_array(collect_set(expr("struct(start, start + length AS stop)")))
    redactions = materialize(
        secrets.groupBy("doc_id", "text_hash").agg(spans.alias("spans")), "secrets"
    )
    redaction_col = get_unique_column_name(docs, "cut")
    text = docs[text_col]
    redaction = col(redaction_col)
    retained_segments = zip_with(
        concat(array(lit(0)), redaction["spans"]["stop"]),
        concat(redaction["spans"]["start"], array(F.length(text))),
        lambda start, stop: substr(text, start + 1, stop - start),
    )
    join_condition = docs[id_col].eqNullSafe(redaction["doc_id"]) & (
        xxhash64(text) == redaction["text_hash"]
    )
    return (
        docs.join(
            with_join_hint(redactions.select(struct("*").alias(redaction_col))),
            join_condition,
            "left",
        )
        .withColumn(
            text_col, coalesce(array_join(retained_segments, replacement), text)
        )
        .drop(redaction_col)
    )
