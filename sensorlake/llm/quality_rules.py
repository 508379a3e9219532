"""Rule-based quality filter: text measures against a table of thresholds.

The thresholds compile into one projection of built-in expressions, so the
filter is a scan without shuffles or user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.text import words

#: Very frequent words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "be", "have",
    "der", "die", "das", "und", "ist", "den", "von", "zu", "nicht", "ein", "im",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "pour", "dans",
    "el", "los", "las", "del", "en", "y", "por", "con", "para", "se", "su",
)


@dataclass(frozen=True)
class Rule:
    """Keep a document only if ``measure / per`` lies within the bounds.

    Measures are column names of :func:`text_measures`.  Without ``per`` the
    measure itself is compared.
    """

    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def holds(self) -> Column:
        scale = F.col(self.per) if self.per else F.lit(1)
        tests = [F.lit(True)]
        if self.at_least is not None:
            tests.append(F.col(self.measure) >= F.lit(self.at_least) * scale)
        if self.at_most is not None:
            tests.append(F.col(self.measure) <= F.lit(self.at_most) * scale)
        held = tests[0]
        for test in tests[1:]:
            held = held & test
        return held


#: What every kept document must satisfy, whatever else is configured.
BASE_RULES = (
    Rule("n_words", at_least=50),
    Rule("n_repeat_words", per="n_words", at_most=0.5),
)

#: Length, symbol, stop-word and line rules for running prose.
PROSE_RULES = (
    Rule("word_chars", per="n_words", at_least=2, at_most=20),
    Rule("n_symbols", per="n_words", at_most=0.3),
    Rule("n_exclamations", per="n_words", at_most=0.3),
    Rule("n_stop_words", at_least=2),
    Rule("n_dup_lines", per="n_lines", at_most=0.5),
)


def text_measures(docs: DataFrame, text: str = "text", window: int = 3) -> DataFrame:
    """Add counts of each text as long columns; a null text counts as empty.

    - ``n_words``, ``word_chars``: words and the characters in them
    - ``n_symbols``, ``n_exclamations``: characters ``#*$%&|<>`` and ``!``
    - ``n_stop_words``: distinct stop words that occur, in lower case or capitalised
    - ``n_lines``, ``n_dup_lines``: lines with a word, and those equal to an earlier one
    - ``n_repeat_words``: words inside runs of ``window`` words that occur
      more than once in the text, all occurrences included

    Columns of these names in ``docs`` are replaced.  Repeated runs are found
    by sorting 64-bit hashes of the runs, so a long text costs n log n.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    stop = F.array(*[F.lit(w) for s in STOP_WORDS for w in (s, s.capitalize())])
    lines = docs.withColumn("_words", words(F.col(text))).withColumn(
        "_lines", F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    n = F.size("_words")
    starts = F.slice("_words", 1, F.greatest(n - (window - 1), F.lit(0)))
    counted = lines.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]+", ""))).cast("long"),
        "n_exclamations": (F.length(body) - F.length(F.replace(body, F.lit("!")))).cast("long"),
        "n_stop_words": F.size(F.array_intersect("_words", stop)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_runs": F.transform(starts, lambda x, i: F.xxhash64(
            x, *[F.get("_words", i + k) for k in range(1, window)])),
    }).drop("_words", "_lines")
    # Only texts in which some run repeats need the sort with positions.
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    ordered = counted.withColumn("_runs", F.when(repeats, F.sort_array(
        F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
    found = ordered.withColumn("_runs", F.sort_array(F.transform(
        F.filter("_runs", lambda x, i: same(x, F.get("_runs", i - 1)) | same(x, F.get("_runs", i + 1))),
        lambda x: x["i"])))
    covered = F.aggregate(
        "_runs", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + window - F.greatest(i, a["end"])).alias("n"),
                              (i + window).alias("end")),
        lambda a: a["n"].cast("long"))
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_runs")


def all_hold(rules: tuple[Rule, ...]) -> Column:
    """One boolean column: every rule of the table holds."""
    held = F.lit(True)
    for rule in rules:
        held = held & rule.holds()
    return held


def judge(docs: DataFrame, text: str = "text", base: tuple[Rule, ...] = BASE_RULES,
          rules: tuple[Rule, ...] = PROSE_RULES) -> DataFrame:
    """Add the text measures, ``base_failed`` and ``kept`` to every document.

    A null or empty text fails the base rules.  Repeated rows are judged
    alike, and an empty table stays empty.  The numbers of judged and kept
    documents are observed under the name ``quality_rules``.  Spark moves no
    filter below that observation, so filtering on a verdict does not evaluate
    the measures once for every mention in the rules.
    """
    judged = text_measures(docs, text).withColumn("base_failed", ~all_hold(base)).withColumn(
        "kept", ~F.col("base_failed") & all_hold(rules))
    return judged.observe("quality_rules", F.count(F.lit(1)).alias("judged"), F.count_if("kept").alias("kept"))
