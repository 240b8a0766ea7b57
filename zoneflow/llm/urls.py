"""Allow or block URLs using explicit rules, falling back to gradient-boosted trees.

Parsing, feature extraction and scoring all run in the JVM, and no page content is read. URLs from
the same host tend to share a label, so hosts are weighted about equally in training and the
train/test split is grouped by host.
"""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.training import sample_rows
from zoneflow.operators.joins import join_lookup
from zoneflow.workspace import cached, materialize

ALLOW, BLOCK = "allow", "block"

# Host name keywords that are typical of advertising, gambling, adult and counterfeit sites.
SPAM_WORDS = (
    "ads adult bet bets betting casino escort jackpot lottery payday pills poker porn replica "
    "slots spam viagra warez xxx"
).split()

# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
_SUFFIX_PRIOR = 20
_TRAINING_ROWS_PER_TASK = 20_000
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, with ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return weak labels ``(url, blocked)`` for unlabelled URLs, based on keywords in the host."""
    blocked = (_count_keyword_matches(F.col("host"), keywords) > 0).alias("blocked")
    return _parse_urls(pages.select("url")).select("url", blocked)


def split_by_host(
    df: DataFrame, fold: int = 0, n_folds: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Split rows into train and test sets so that no ``url`` host appears in both."""
    is_held_out = F.crc32(_host().cast("binary")) % n_folds == fold
    return df.filter(~is_held_out), df.filter(is_held_out)


def lexical_features(watch_words: Sequence[str] = SPAM_WORDS) -> dict[str, Column]:
    """Return the feature expressions for the ``url`` column by name, without suffix statistics."""

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    url, host, path = _url(), _host(), _path()
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    # Trees break ties between splits by feature order, so the most informative features come first.
    return {
        "host_watch_words": _count_keyword_matches(host, watch_words),
        "path_watch_words": _count_keyword_matches(_ascii_lower(path), watch_words),
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "suffix_length": F.length(_suffix(host)),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "parameters": count_matches(query, r"[^&;]+"),
        "host_hyphens": count_matches(host, "-"),
        "escapes": count_matches(url, "[%@]"),
        "url_digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "url_entropy": character_entropy(url),
        "host_entropy": character_entropy(host),
    }


@dataclass(frozen=True)
class UrlFilter:
    """A gradient-boosted URL classifier over lexical features and host suffix statistics."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float
    watch_words: Sequence[str]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = 100_000,
        n_trees: int = 15,
        max_depth: int = 4,
        watch_words: Sequence[str] = SPAM_WORDS,
    ) -> "UrlFilter":
        """Train on ``url`` and ``blocked``, after dropping duplicates and rows with nulls.

        Suffix statistics use all rows, while the trees are trained on at most ``max_examples``.
        Unless both classes are present, no trees are trained and every URL gets the overall block
        rate as its score. The lowercase ``watch_words`` only feed count features; their effect is
        learned from the labels.
        """
        examples = labelled_df.select(
            "url", F.col("blocked").cast("double").alias("label")
        )
        examples = materialize(_parse_urls(examples.dropna().distinct()))
        n_examples, block_rate = examples.agg(
            F.count("*"), F.zeroifnull(F.avg("label"))
        ).first()
        smoothed = (F.sum("label") + _SUFFIX_PRIOR * block_rate) / (
            F.count("*") + _SUFFIX_PRIOR
        )
        suffix_stats = materialize(
            examples.groupBy("suffix").agg(
                (F.count("*") / max(n_examples, 1)).alias("suffix_share"),
                smoothed.alias("suffix_block_rate"),
            )
        )
        baseline = cls(None, suffix_stats, block_rate, tuple(watch_words))
        sample = materialize(
            sample_rows(examples, F.struct("url", "label"), max_examples)
        )
        if sample.select("label").distinct().count() < 2:
            return baseline
        n_partitions = 1 + min(n_examples, max_examples) // _TRAINING_ROWS_PER_TASK
        # Power-of-two weights sum exactly, so the result does not depend on summation order.
        weights = sample.groupBy("host").agg(
            F.expr("pow(0.5, round(log2(count(*)))) AS weight")
        )
        weighted_df = join_lookup(sample, weights, ["host"]).repartition(
            n_partitions, "url"
        )
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            seed=0,
            weightCol="weight",
        )
        features_df = baseline._with_features(weighted_df).select(
            "label", "weight", "features"
        )
        with cached(features_df) as train_df:
            return replace(baseline, trees=classifier.fit(train_df))

    def judge(
        self, pages: DataFrame, rules: Iterable[UrlRule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Classify each row, returning ``(page_id, url, host, path, rule, verdict, score)``.

        The longest matching rule applies, and block rules win ties. If no rule matches, ``rule``
        is null and the URL is blocked when the model's ``score`` exceeds ``threshold``.
        A URL that is null or has no ``://`` gets an empty host and path, and is scored as usual.
        Duplicates are kept, long URLs are not truncated, other columns are ignored, and empty
        input gives an empty result.
        """
        scored_df = self._scored(pages.select("page_id", "url"))
        model_verdict = F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
        return scored_df.withColumn("fit", _best_matching_rule(rules)).select(
            "page_id",
            "url",
            "host",
            "path",
            "fit.rule",
            F.coalesce("fit.verdict", model_verdict).alias("verdict"),
            "score",
        )

    def evaluate(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Evaluate the model, without rules, on the distinct non-null ``(url, blocked)`` rows.

        Returns one row with the confusion matrix counts ``caught`` (TP), ``missed`` (FN),
        ``wrongly_blocked`` (FP) and ``left_alone`` (TN), plus ``precision`` and ``recall``, which
        are null when their denominator is zero.
        """
        scored_df = self._scored(
            df.selectExpr("url", "boolean(blocked)").dropna().distinct()
        )
        counts = scored_df.withColumn("flagged", F.col("score") > threshold).selectExpr(
            "count_if(blocked AND flagged) AS caught",
            "count_if(blocked AND NOT flagged) AS missed",
            "count_if(NOT blocked AND flagged) AS wrongly_blocked",
            "count_if(NOT blocked AND NOT flagged) AS left_alone",
        )
        return counts.selectExpr(
            "*",
            "try_divide(caught, caught + wrongly_blocked) AS precision",
            "try_divide(caught, caught + missed) AS recall",
        )

    def importances(self) -> dict[str, float]:
        """Return the feature importances by name, as each feature's share of the total gain."""
        if self.trees is None:
            return {}
        return dict(
            zip(self._features(), self.trees.featureImportances.toArray().tolist())
        )

    def _scored(self, df: DataFrame) -> DataFrame:
        if self.trees is None:
            return _parse_urls(df).withColumn("score", F.lit(self.block_rate))
        predictions = self.trees.transform(self._with_features(_parse_urls(df)))
        return predictions.withColumn("score", vector_to_array("probability")[1])

    def _features(self) -> dict[str, Column]:
        return lexical_features(self.watch_words) | {
            "suffix_share": F.zeroifnull("suffix_share"),
            "suffix_block_rate": F.coalesce(
                "suffix_block_rate", F.lit(self.block_rate)
            ),
        }

    def _with_features(self, parsed_df: DataFrame) -> DataFrame:
        values = F.array(
            [feature.cast("double") for feature in self._features().values()]
        )
        enriched_df = join_lookup(parsed_df, self.suffixes, ["suffix"], "left")
        return enriched_df.withColumn("features", array_to_vector(values))


def character_entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string in bits, from run lengths of its sorted characters."""

    def accumulate(acc: Column, char: Column) -> Column:
        count = F.when(char == acc["last"], acc["run"] + 1).otherwise(1.0)
        delta = count * F.log2(count) - (count - 1) * F.log2(
            F.greatest(count - 1, F.lit(1.0))
        )
        total = acc["sum"] + delta
        return F.struct(char.alias("last"), count.alias("run"), total.alias("sum"))

    length = F.greatest(F.length(text), F.lit(1))
    initial = F.struct(
        F.lit("").alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("sum")
    )
    n_log_n = F.aggregate(F.sort_array(F.split(text, "")), initial, accumulate)["sum"]
    return F.log2(length) - n_log_n / length


def _parse_urls(df: DataFrame) -> DataFrame:
    parsed_df = df.withColumns({"host": _host(), "path": _path()})
    return parsed_df.withColumn("suffix", _suffix(F.col("host")))


def _url() -> Column:
    return F.coalesce(F.col("url").cast("string"), F.lit(""))


def _host() -> Column:
    return _ascii_lower(F.regexp_extract(_url(), _HOST_AND_PATH, 1))


def _path() -> Column:
    return F.regexp_extract(_url(), _HOST_AND_PATH, 2)


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_keyword_matches(text: Column, keywords: Sequence[str]) -> Column:
    """Count the distinct keywords that appear in lowercase text, delimited by non-letters."""
    keyword_array = F.lit(list(keywords)).cast("array<string>")
    return F.size(F.array_intersect(F.split(text, "[^a-z]+"), keyword_array))


def _best_matching_rule(rules: Iterable[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<rule string, verdict string>"))
