"""Bias-measurement jobs: vocabularies, matched samples, classifiers and their reading.

The question: given only the words used to describe a person, can a model
tell women from men better than chance, once occupation is held fixed?
Samples are matched within occupations (equal numbers of each gender), a
regularised logistic regression predicts gender from binary term features,
and accuracy above one half over repeated holdouts signals that the two are
described differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens import FEMALE, MALE
from leadlens.operators import enrich, matching, model, text
from leadlens.operators.vocabulary import top_k_per, top_terms
from leadlens.plans.build import TERM_CTES, Build, sql_with
from leadlens.plans.describe import TOP_TERMS

RUNS = 50
PERMUTATIONS = 100
SEED = 0
C = 1.0
EXTREMES = 5
TOPICS = 10


# -- vocabularies -------------------------------------------------------------
def _top_adjectives(b: Build, k: int = TOP_TERMS) -> DataFrame:
    counts = b.term_counts().where(F.col("pos") == text.ADJ)
    return top_terms(counts, k, ["gender"])


def _top_nouns(b: Build, k: int = TOP_TERMS) -> DataFrame:
    counts = b.term_counts().where(F.col("pos") == text.NOUN)
    return top_terms(counts, k, ["gender"])


def adjective_vocab(b: Build, k: int = TOP_TERMS) -> DataFrame:
    """(term): union of each gender's k most used lexicon adjectives."""
    return _top_adjectives(b, k).select("term").distinct()


def _mixed_pool(b: Build, k: int = TOP_TERMS) -> DataFrame:
    """Per gender, the k best (term, pos) rows of the pooled adjective and noun top k."""
    pooled = _top_adjectives(b, k).unionByName(_top_nouns(b, k)).drop("rank")
    return top_k_per(pooled, k, ["gender"], [F.desc("count"), F.asc("term"), F.asc("pos")])


def mixed_vocab(b: Build, k: int = TOP_TERMS) -> DataFrame:
    return _mixed_pool(b, k).select("term").distinct()


def adjective_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The adjective model's vocabulary: union of each gender's 100 most used adjectives."""
    return adjective_vocab(Build(spark, root))


def mixed_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The mixed model's vocabulary: union of each gender's 100 most used terms of both kinds."""
    return mixed_vocab(Build(spark, root))


def vocabulary_composition(spark: SparkSession, root: str) -> DataFrame:
    """Adjectives and nouns among each gender's mixed top 100."""
    b = Build(spark, root)
    pool = _mixed_pool(b)
    grid = pool.select("gender").distinct().select(
        "gender", F.explode(F.array(F.lit(text.ADJ), F.lit(text.NOUN))).alias("pos"))
    counts = pool.groupBy("gender", "pos").agg(F.count(F.lit(1)).alias("terms"))
    out = grid.join(counts, ["gender", "pos"], "left").select(
        "gender", "pos", F.coalesce("terms", F.lit(0)).cast("bigint").alias("terms"))
    return b.labelled(out)


def _field_model_rows(b: Build, one_per_person: bool = False) -> DataFrame:
    rows = enrich.assign_fields(b.model_rows(one_per_person=one_per_person),
                                b.table("occupation_labels"),
                                b.table("occupation_fields"))
    return rows.where(F.col("field") != "other")


def field_term_counts(b: Build) -> DataFrame:
    """(field, gender, term, people) over the model rows of known fields.

    Each person is shuffled once a field with all their terms, not once for every term.
    """
    people = _field_model_rows(b).groupBy("field", "gender", "id").agg(F.flatten(F.collect_set("adjectives")).alias("_terms"))
    terms = people.select("field", "gender", F.explode(F.array_distinct("_terms")).alias("term"))
    return terms.groupBy("field", "gender", "term").agg(F.count(F.lit(1)).alias("people"))


def field_term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people per adjective within each occupation field and gender."""
    return field_term_counts(Build(spark, root))


def _field_vocab(b: Build, k: int = TOP_TERMS) -> DataFrame:
    ranked = top_terms(field_term_counts(b), k, ["field", "gender"], count="people")
    return ranked.select("field", "term").distinct()


def field_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Per field, the union of each gender's 100 most used adjectives within it."""
    return _field_vocab(Build(spark, root))


# -- rows, features and splits --------------------------------------------------
def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Person-occupation rows of the term table in the 100 largest occupations."""
    return Build(spark, root).model_rows()


def _vocab_dims(vocab: DataFrame, keys: list[str]) -> dict[str, int]:
    """Vocabulary size per model group (joined key values), or under 'all' without keys."""
    sizes = vocab.groupBy(*keys).agg(F.count(F.lit(1)).alias("d")).collect()
    if not keys:
        return {"all": sizes[0]["d"] if sizes else 0}
    return {"\u001f".join(str(r[k]) for k in keys): r["d"] for r in sizes}


def _encoded(b: Build, kind: str,
             one_per_person: bool = False) -> tuple[DataFrame, DataFrame, list[str]]:
    """Encoded model rows, the indexed vocabulary and the key columns of one model kind.

    kind 'adjectives': adjective vocabulary over adjectives; 'mixed': mixed
    vocabulary over adjectives followed by nouns; 'fields': each field's own
    adjective vocabulary, rows of field 'other' left out.
    """
    suffix = "_first" if one_per_person else ""
    if kind == "fields":
        rows = _field_model_rows(b, one_per_person).drop("label")
        vocab = model.vocabulary_index(_field_vocab(b), ["field"])
        keys = ["field"]
        words = "adjectives"
    else:
        rows = b.model_rows(one_per_person=one_per_person)
        vocab = model.vocabulary_index(adjective_vocab(b) if kind == "adjectives"
                                       else mixed_vocab(b))
        keys = []
        words = "adjectives"
        if kind == "mixed":
            rows = text.concat_terms(rows)
            words = "words"
    vocab = b.stage(f"vocab_{kind}", lambda: vocab)

    def make() -> DataFrame:
        enc = model.encode(rows, vocab, words, keys)
        return enc.withColumn("label", model.female_label())
    return b.stage(f"encoded_{kind}{suffix}", make), vocab, keys


def encode_terms(spark: SparkSession, root: str) -> DataFrame:
    """Model rows with a female label and binary features over the adjective vocabulary."""
    enc, _, _ = _encoded(Build(spark, root), "adjectives")
    return enc.select("id", "gender", "occupation", "label", "features")


def matched_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """One matched draw: equal women and men per occupation, split 70/30."""
    rows = Build(spark, root).model_rows()
    drawn = matching.matched_split(rows, ["occupation"], runs=1, seed=seed)
    return drawn.select("id", "gender", "occupation", "split")


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per occupation, gender and split of the matched sample."""
    plan = matching.split_plan(Build(spark, root).model_rows(), ["occupation"])
    return matching.split_sizes(plan, ["occupation"]).select(
        "occupation", "gender", "split", F.col("rows").cast("bigint"))


# -- the repeated holdout ------------------------------------------------------
def _key(keys: list[str]) -> F.Column:
    cols = [F.col(k).cast("string") for k in keys]
    return F.concat_ws("\u001f", *cols)


def holdout_runs(b: Build, kind: str, runs: int = RUNS, seed: int = SEED,
                 c: float = C, one_per_person: bool = False) -> dict[str, DataFrame]:
    """Fit and score ``runs`` matched draws of one model kind, all models at once.

    ``one_per_person`` keeps each person in one occupation only (see
    ``Build.model_rows``), so no person is both trained and tested on.
    Returns what :func:`fitted_draws` does.
    """
    enc, vocab, keys = _encoded(b, kind, one_per_person)
    suffix = "_first" if one_per_person else ""
    name = f"{kind}_{runs}_{seed}{suffix}"
    parted = _parted(b, name, enc, [*keys, "occupation"], runs, seed)
    drawn = b.stage(f"split_{name}", lambda: matching.drawn_rows(parted))
    return fitted_draws(b, drawn, vocab, keys, training_counts(parted, keys), c)


def _parted(b: Build, name: str, encoded: DataFrame, strata: list[str], runs: int, seed: int) -> DataFrame:
    """The stage ``parts_<name>``: rows in matched strata and the part each has in every one of ``runs`` draws."""
    needed = encoded.select(*strata, "id", "gender", "features", "label")
    return b.stage(f"parts_{name}", lambda: matching.matched_parts(needed, strata, runs=runs, seed=seed))


def training_counts(parted: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., features, label, copies): whether each run trains on a row, read where the row is."""
    copies = F.transform("parts", lambda part: (part == matching.TRAIN).cast("tinyint"))
    return parted.select(*keys, "features", "label", copies.alias("copies"))


def dealt_counts(dealt: DataFrame, deals: int) -> DataFrame:
    """Like :func:`training_counts`, for the rows of ``matching.dealt_labels``: run 0 has their own labels."""
    ones = F.array(*[F.sum(F.col("labels")[run]) for run in range(deals + 1)])
    counted = dealt.where("split = 'train'").groupBy("features").agg(ones.alias("ones"), F.count(F.lit(1)).alias("n"))
    zeros = F.transform("ones", lambda n: F.col("n") - n)
    labelled = F.array(F.struct(F.lit(0).alias("label"), zeros.alias("copies")), F.struct(F.lit(1).alias("label"), F.col("ones").alias("copies")))
    return counted.select("features", F.inline(labelled)).coalesce(2 * dealt.sparkSession.sparkContext.defaultParallelism)


def fitted_draws(b: Build, drawn: DataFrame, vocab: DataFrame, keys: list[str], counts: DataFrame,
                 c: float = C) -> dict[str, DataFrame]:
    """Fit every run of the rows ``drawn`` on its training part and score its test part.

    ``counts`` are the :func:`training_counts` of the same draws, to which the models are fitted.

    Returns 'runs' (keys..., run, n_train, n_test, accuracy, auc),
    'coefficients' (keys..., run, term, coefficient), the 'scored' test rows
    and the 'drawn' rows of every run with their split.
    """
    mkey = keys + ["run"]
    vocab_dims = _vocab_dims(vocab, keys)

    fitted = model.fit_draws(counts.withColumn("key", _key(keys) if keys else F.lit("all")), vocab_dims, c=c)
    wrows = [(*(group.split("\u001f") if keys else []), run, [float(x) for x in v[:-1]], float(v[-1]))
             for (group, run), v in fitted.items()]
    schema = ", ".join([*(f"{k} string" for k in keys), "run int", "w array<double>",
                        "b double"])
    weights = b.spark.createDataFrame(wrows, schema)
    scored = model.score(drawn.where(F.col("split") == "test"), weights, mkey)
    metrics = model.accuracy_auc(scored, mkey)
    sizes = drawn.groupBy(*mkey).agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("bigint").alias("n_train"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("bigint").alias("n_test"))
    run_table = sizes.join(metrics, mkey).select(
        *keys, F.col("run").cast("int"), "n_train", "n_test", "accuracy", "auc")
    coef = weights.select(*mkey, F.posexplode("w").alias("idx", "coefficient")).join(
        vocab, [*keys, "idx"]).select(*mkey, "term", "coefficient")
    intercept = weights.select(*mkey, F.lit(model.INTERCEPT).alias("term"),
                               F.col("b").alias("coefficient"))
    return {"runs": run_table, "coefficients": coef.unionByName(intercept), "scored": scored,
            "drawn": drawn}


def metric_spread(runs: DataFrame, by: list[str]) -> DataFrame:
    """Mean and population deviation of accuracy and ROC area per ``by``."""
    return runs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("accuracy").alias("mean_accuracy"), F.stddev_pop("accuracy").alias("std_accuracy"),
        F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"))


def ranked_coefficients(b: Build, coef: DataFrame) -> DataFrame:
    """One model's terms by coefficient, largest first, with their lexicon strength and polarity."""
    terms = coef.where(F.col("term") != model.INTERCEPT)
    w = Window.orderBy(F.desc("coefficient"), F.asc("term"))
    ranked = terms.withColumn("rank", F.row_number().over(w).cast("int"))
    ann = enrich.annotate_lexicon(ranked, b.table("subjectivity_lexicon"))
    return ann.select("term", "rank", "coefficient", "strength", "subj")


def _lazy_holdout(b: Build, kind: str, runs: int):
    """A function giving ``holdout_runs(b, kind, runs)``, computed on first call only.

    Stages read back by a resumed build never call it, so a resumed study
    does not refit models whose results are already written.
    """
    memo: dict[str, dict[str, DataFrame]] = {}

    def get() -> dict[str, DataFrame]:
        if "res" not in memo:
            memo["res"] = holdout_runs(b, kind, runs)
        return memo["res"]
    return get


def _bias_model(b: Build, kind: str, runs: int) -> DataFrame:
    res = _lazy_holdout(b, kind, runs)
    run_table = b.stage(f"runs_{kind}", lambda: res()["runs"])
    split_name = f"split_{kind}_{runs}_{SEED}"

    def overlap() -> DataFrame:
        if not b.has(split_name):
            res()
        return matching.split_overlap(b.stage(split_name, lambda: res()["drawn"]))
    b.stage(f"split_overlap_{kind}", overlap)
    b.stage(f"coefficients_{kind}_run0", lambda: ranked_coefficients(
        b, res()["coefficients"].where(F.col("run") == 0).drop("run")))
    b.stage(f"confusion_{kind}_run0", lambda: model.confusion(
        res()["scored"].where(F.col("run") == 0)))
    b.stage(f"summary_{kind}", lambda: metric_spread(run_table, []))
    return run_table


def _field_runs(b: Build, runs: int) -> DataFrame:
    res = _lazy_holdout(b, "fields", runs)
    return b.stage("runs_fields", lambda: res()["runs"])


def adjective_bias_model(spark: SparkSession, root: str, runs: int = RUNS) -> DataFrame:
    """50 matched holdouts predicting gender from lexicon adjectives: size, accuracy, AUC."""
    return _bias_model(Build(spark, root), "adjectives", runs).select(
        "run", "n_train", "n_test", "accuracy", "auc")


def mixed_bias_model(spark: SparkSession, root: str, runs: int = RUNS) -> DataFrame:
    """The same holdouts with adjectives and neutralised nouns as features."""
    return _bias_model(Build(spark, root), "mixed", runs).select(
        "run", "n_train", "n_test", "accuracy", "auc")


def field_bias_model(spark: SparkSession, root: str, runs: int = RUNS) -> DataFrame:
    """The adjective holdouts within each occupation field, every field's runs fitted together."""
    return _field_runs(Build(spark, root), runs).select(
        "field", "run", "n_train", "n_test", "accuracy", "auc")


def permutation_accuracies(b: Build, permutations: int, seed: int = SEED) -> DataFrame:
    """(run, n_train, n_test, accuracy, auc) of the adjective model on one matched draw.

    Run 0 has the real labels; in each other run they are dealt out anew within every
    occupation and split.  All models are fitted together.
    """
    enc, vocab, _ = _encoded(b, "adjectives")
    drawn = matching.drawn_rows(_parted(b, f"adjectives_1_{seed}", enc, ["occupation"], 1, seed)).select(
        "occupation", "split", "id", "features", "label")
    dealt = b.stage(f"dealt_{permutations}_{seed}", lambda: matching.dealt_labels(
        drawn, ["occupation", "split"], permutations, seed))
    return b.stage(f"permutation_accuracies_{permutations}_{seed}", lambda: fitted_draws(
        b, matching.each_deal(dealt), vocab, [], counts=dealt_counts(dealt, permutations))["runs"])


def bias_permutation_test(spark: SparkSession, root: str, permutations: int = PERMUTATIONS) -> DataFrame:
    """Whether the adjective model's accuracy could be chance: its accuracy with real and with reassigned genders.

    ``p_value`` is the share of fits at or above the real one's accuracy, itself
    included.  No row is returned when no occupation can be matched.
    """
    runs = permutation_accuracies(Build(spark, root), permutations)
    real, chance = F.when(F.col("run") == 0, F.col("accuracy")), F.when(F.col("run") > 0, F.col("accuracy"))
    observed = runs.where("run = 0").select("accuracy").scalar()
    return runs.agg(
        F.count(chance).cast("int").alias("permutations"), F.max("n_train").alias("n_train"), F.max("n_test").alias("n_test"),
        F.max(real).alias("observed_accuracy"), F.avg(chance).alias("mean_permuted"),
        F.stddev_pop(chance).alias("std_permuted"),
        F.try_divide(F.count_if(F.col("accuracy") >= observed), F.count(F.lit(1))).alias("p_value")).where("p_value IS NOT NULL")


def fit_classifier(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Coefficients of the adjective model fitted on one matched training draw."""
    b = Build(spark, root)
    res = holdout_runs(b, "adjectives", runs=1, seed=seed)
    return res["coefficients"].select("term", "coefficient")


def coefficient_table(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Vocabulary terms ranked by fitted coefficient, with lexicon strength and polarity."""
    b = Build(spark, root)
    res = holdout_runs(b, "adjectives", runs=1, seed=seed)
    return ranked_coefficients(b, res["coefficients"].drop("run"))


def metric_summary_of(b: Build, runs: int = RUNS) -> DataFrame:
    adj = _bias_model(b, "adjectives", runs).select(
        F.lit("adjectives").alias("model"), F.lit("all").alias("field"), "accuracy", "auc")
    mixed = _bias_model(b, "mixed", runs).select(
        F.lit("mixed").alias("model"), F.lit("all").alias("field"), "accuracy", "auc")
    fields = _field_runs(b, runs).select(
        F.lit("adjectives").alias("model"), "field", "accuracy", "auc")
    return metric_spread(adj.unionByName(mixed).unionByName(fields), ["model", "field"])


def metric_summary(spark: SparkSession, root: str, runs: int = RUNS) -> DataFrame:
    """Mean and population deviation of accuracy and AUC per model and field."""
    return metric_summary_of(Build(spark, root), runs)


def metric_box_stats(spark: SparkSession, root: str, runs: int = RUNS) -> DataFrame:
    """Box-plot numbers of the per-field holdout metrics."""
    run_table = _field_runs(Build(spark, root), runs)
    long = run_table.select("field", F.explode(F.array(
        F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
        F.struct(F.lit("auc").alias("metric"), F.col("auc").alias("value")))).alias("m")
    ).select("field", "m.*").where(F.col("value").isNotNull())
    q = long.groupBy("field", "metric").agg(
        F.percentile("value", 0.25).alias("q1"), F.percentile("value", 0.5).alias("median"),
        F.percentile("value", 0.75).alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    j = long.join(q, ["field", "metric"])
    inside = (F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))
    whisk = j.groupBy("field", "metric", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"))
    out = j.join(whisk.select("field", "metric", "lower_whisker", "upper_whisker"),
                 ["field", "metric"])
    outliers = out.groupBy("field", "metric").agg(F.sum(F.when(
        (F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker")),
        1).otherwise(0)).cast("bigint").alias("outliers"))
    return whisk.join(outliers, ["field", "metric"]).select(
        "field", "metric", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


# -- a fixed linear model: scoring, metrics and reading -------------------------
def _stand_in(b: Build, kind: str = "adjectives") -> tuple[DataFrame, DataFrame, DataFrame]:
    enc, vocab, _ = _encoded(b, kind)
    weights = model.stand_in_weights(vocab)
    return enc, vocab, weights


def score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Encoded rows scored by the fixed term-weight model: score, probability, prediction."""
    enc, _, weights = _stand_in(Build(spark, root))
    return model.score(enc, weights).select("id", "occupation", "label", "score",
                                            "probability", "prediction")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """True against predicted label counts of the fixed-weight scores."""
    return model.confusion(score_rows(spark, root))


def test_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives, accuracy and exact ROC area of the fixed-weight scores."""
    return model.accuracy_auc(score_rows(spark, root))


def _term_weights(b: Build, kind: str = "adjectives") -> DataFrame:
    _, vocab, _ = _encoded(b, kind)
    from leadlens.functions.hashing import stand_in_weight
    return vocab.select("term", stand_in_weight("term").alias("weight"))


def extreme_terms(spark: SparkSession, root: str, k: int = EXTREMES) -> DataFrame:
    """The five terms with the largest and the five with the smallest fixed weight."""
    return model.extremes(_term_weights(Build(spark, root)), k)


def presence(rows: DataFrame, words: str, distinct_people: bool = False) -> DataFrame:
    """Per term: rows of each gender holding it (per occurrence) and percentages.

    With ``distinct_people`` both counts are of distinct ids instead of
    person-occupation rows and word occurrences.
    """
    if distinct_people:
        totals = rows.groupBy("gender").agg(F.count_distinct("id").alias("_rows"))
        occ = rows.select("gender", "id", F.explode(words).alias("term")) \
            .groupBy("gender", "term").agg(F.count_distinct("id").alias("count"))
    else:
        totals = rows.groupBy("gender").agg(F.count(F.lit(1)).alias("_rows"))
        occ = rows.select("gender", F.explode(words).alias("term")).groupBy("gender", "term") \
            .agg(F.count(F.lit(1)).alias("count"))
    occ = occ.join(F.broadcast(totals), "gender") \
        .withColumn("pct", F.col("count") * 100.0 / F.col("_rows"))
    piv = occ.groupBy("term").agg(
        F.sum(F.when(F.col("gender") == FEMALE, F.col("count"))).alias("count_female"),
        F.sum(F.when(F.col("gender") == MALE, F.col("count"))).alias("count_male"),
        F.sum(F.when(F.col("gender") == FEMALE, F.col("pct"))).alias("pct_female"),
        F.sum(F.when(F.col("gender") == MALE, F.col("pct"))).alias("pct_male"))
    return piv.where((F.col("count_female") > 0) & (F.col("count_male") > 0)).select(
        "term", F.col("count_female").cast("bigint"), F.col("count_male").cast("bigint"),
        "pct_female", "pct_male")


def term_presence(spark: SparkSession, root: str, distinct_people: bool = False) -> DataFrame:
    """Per adjective, the share of women's and of men's model rows holding it.

    Rows are person-occupation rows; ``distinct_people`` counts people instead.
    """
    return presence(Build(spark, root).model_rows(), "adjectives", distinct_people)


def mixed_term_presence(spark: SparkSession, root: str,
                        distinct_people: bool = False) -> DataFrame:
    """Per word of the mixed model, the share of women's and men's model rows holding it."""
    return presence(text.concat_terms(Build(spark, root).model_rows()), "words",
                     distinct_people)


def extreme_term_presence(spark: SparkSession, root: str, k: int = EXTREMES) -> DataFrame:
    """Presence of the most gender-leaning fixed-weight terms in each gender's rows."""
    b = Build(spark, root)
    ext = model.extremes(_term_weights(b), k).select("side", "term")
    pres = presence(b.model_rows(), "adjectives")
    return ext.join(pres, "term").select("side", "term", "count_female", "count_male",
                                         "pct_female", "pct_male")


def jaccard(rows: DataFrame, words: str, terms: DataFrame) -> DataFrame:
    """Per gender and ordered term pair: people with both / people with either.

    Each person's own terms are paired and the pairs counted per gender, so no
    pairs of people are formed.  A term paired with itself counts 0; a pair of
    terms that nobody of the gender has is null.
    """
    terms = terms.select("term").distinct()
    held = (rows.select("gender", "id", F.explode(words).alias("term")).join(F.broadcast(terms), "term")
            .groupBy("gender", "id").agg(F.collect_set("term").alias("terms")))
    both = (held.select("gender", "terms", F.explode("terms").alias("term_a"))
            .select("gender", "term_a", F.explode("terms").alias("term_b"))
            .groupBy("gender", "term_a", "term_b").agg(F.count(F.lit(1)).alias("both")))
    people = both.where("term_a = term_b").select("gender", F.col("term_a").alias("term"), F.col("both").alias("n"))
    every = terms.agg(F.collect_set("term").alias("terms"))
    pairs = (rows.select("gender").distinct().join(F.broadcast(every))
             .select("gender", "terms", F.explode("terms").alias("term_a"))
             .select("gender", "term_a", F.explode("terms").alias("term_b")))
    counted = (pairs.join(both, ["gender", "term_a", "term_b"], "left")
               .join(people.withColumnsRenamed({"term": "term_a", "n": "n_a"}), ["gender", "term_a"], "left")
               .join(people.withColumnsRenamed({"term": "term_b", "n": "n_b"}), ["gender", "term_b"], "left")
               .na.fill(0, ["both", "n_a", "n_b"]))
    either = F.col("n_a") + F.col("n_b") - F.col("both")
    jaccard = F.when(F.col("term_a") == F.col("term_b"), 0.0).otherwise(F.try_divide(F.col("both").cast("double"), either))
    return counted.select("gender", "term_a", "term_b", jaccard.alias("jaccard"))


def term_jaccard(spark: SparkSession, root: str, k: int = EXTREMES) -> DataFrame:
    """Co-occurrence (Jaccard over people) of the most gender-leaning adjectives, per gender."""
    b = Build(spark, root)
    terms = model.extremes(_term_weights(b), k).select("term").distinct()
    return jaccard(b.model_rows(), "adjectives", terms)


def mixed_term_jaccard(spark: SparkSession, root: str, k: int = EXTREMES) -> DataFrame:
    """The same co-occurrence for the most gender-leaning words of the mixed vocabulary."""
    b = Build(spark, root)
    terms = model.extremes(_term_weights(b, "mixed"), k).select("term").distinct()
    return jaccard(text.concat_terms(b.model_rows()), "words", terms)


def topic_scores(spark: SparkSession, root: str, k: int = TOPICS) -> DataFrame:
    """Topic categories best represented among female-leaning and male-leaning terms."""
    b = Build(spark, root)
    return topics_of(b, _term_weights(b), k)


def topics_of(b: Build, weights: DataFrame, k: int = TOPICS) -> DataFrame:
    """Per side, the k categories that hold most of its terms in ``weights(term, weight)``."""
    listed = weights.where(F.col("weight") != 0).select(
        F.when(F.col("weight") > 0, "female").otherwise("male").alias("side"),
        F.lower("term").alias("word"))
    sizes = listed.groupBy("side").agg(F.count(F.lit(1)).alias("_n"))
    topics = b.table("topic_words")
    hits = listed.join(topics, "word").groupBy("side", "category").agg(
        F.count(F.lit(1)).alias("_hits"))
    grid = (topics.select("category").distinct()
            .select("category", F.explode(F.array(F.lit("female"), F.lit("male"))).alias("side"))
            .join(F.broadcast(sizes), "side", "left"))
    scored = grid.join(hits, ["side", "category"], "left").withColumn(
        "score", F.try_divide(F.coalesce("_hits", F.lit(0)).cast("double"), F.col("_n")))
    ranked = top_k_per(scored, k, ["side"], [F.desc_nulls_last("score"), F.asc("category")])
    return ranked.select("side", F.col("rank").cast("int"), "category", "score")


# -- checks in SQL (DuckDB over the raw tables) -------------------------------
def _sql_weights(vocab: str) -> str:
    h = "('0x' || left(md5('w:' || term), 8))::BIGINT"
    return f"SELECT term, idx, (({h} % 2001) - 1000)::DOUBLE / 1024 AS weight FROM {vocab}"


def _sql_extremes(weights: str) -> str:
    return f"""
SELECT * FROM (SELECT 'high' AS side, (row_number() OVER (ORDER BY weight DESC, term))::INTEGER AS rank,
                      term, weight FROM {weights} QUALIFY rank <= 5)
UNION ALL
SELECT * FROM (SELECT 'low' AS side, (row_number() OVER (ORDER BY weight, term))::INTEGER AS rank,
                      term, weight FROM {weights} QUALIFY rank <= 5)"""


MODEL_CTES = TERM_CTES + f""",
olab AS (SELECT code, arg_max(label, line_no) AS label FROM occupation_labels GROUP BY code),
mfields AS (
  SELECT m.*, coalesce(f.field, 'other') AS field
  FROM model_rows m LEFT JOIN olab l ON m.occupation = l.code
  LEFT JOIN occupation_fields f ON coalesce(l.label, 'other') = f.label
),
top_adj AS (
  SELECT gender, term, count, row_number() OVER (PARTITION BY gender ORDER BY count DESC, term) AS rank
  FROM term_counts WHERE pos = 'ADJ' QUALIFY rank <= 100
),
top_noun AS (
  SELECT gender, term, count, row_number() OVER (PARTITION BY gender ORDER BY count DESC, term) AS rank
  FROM term_counts WHERE pos = 'NOUN' QUALIFY rank <= 100
),
adj_vocab AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS idx
              FROM (SELECT DISTINCT term FROM top_adj)),
pool AS (
  SELECT gender, term, pos, count,
         row_number() OVER (PARTITION BY gender ORDER BY count DESC, term, pos) AS rank
  FROM (SELECT gender, term, 'ADJ' AS pos, count FROM top_adj
        UNION ALL SELECT gender, term, 'NOUN', count FROM top_noun)
  QUALIFY rank <= 100
),
mixed_vocab AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS idx
                FROM (SELECT DISTINCT term FROM pool)),
ftf AS (
  SELECT field, gender, term, count(DISTINCT id) AS people
  FROM (SELECT field, gender, id, unnest(adjectives) AS term FROM mfields WHERE field <> 'other')
  GROUP BY ALL
),
field_vocab AS (
  SELECT DISTINCT field, term FROM (
    SELECT field, term, row_number() OVER (PARTITION BY field, gender ORDER BY people DESC, term) AS rank
    FROM ftf QUALIFY rank <= 100)
),
weights AS ({_sql_weights('adj_vocab')}),
mixed_weights AS ({_sql_weights('mixed_vocab')}),
scored AS (
  SELECT r.id, r.occupation, CASE WHEN r.gender = 'Q6581072' THEN 1 ELSE 0 END AS label,
         coalesce((SELECT sum(w.weight) FROM unnest(r.adjectives) u(t) JOIN weights w ON w.term = u.t),
                  0)::DOUBLE AS score
  FROM model_rows r
),
scored2 AS (
  SELECT *, 1 / (1 + exp(-score)) AS probability, CASE WHEN score > 0 THEN 1 ELSE 0 END AS prediction
  FROM scored
),
tot AS (SELECT gender, count(*) AS n FROM model_rows GROUP BY gender)"""


def _sql_presence(words: str) -> str:
    return f"""
SELECT f.term, f.c AS count_female, m.c AS count_male,
       100.0 * f.c / tf.n AS pct_female, 100.0 * m.c / tm.n AS pct_male
FROM (SELECT gender, term, count(*) AS c
      FROM (SELECT gender, unnest({words}) AS term FROM model_rows) GROUP BY ALL) f
JOIN (SELECT gender, term, count(*) AS c
      FROM (SELECT gender, unnest({words}) AS term FROM model_rows) GROUP BY ALL) m
  ON f.term = m.term AND f.gender = 'Q6581072' AND m.gender = 'Q6581097'
JOIN tot tf ON tf.gender = f.gender JOIN tot tm ON tm.gender = m.gender"""


def _sql_jaccard(words: str, weights: str) -> str:
    return f""",
ext AS (SELECT DISTINCT term FROM ({_sql_extremes(weights)})),
has AS (
  SELECT DISTINCT gender, id, term FROM (SELECT gender, id, unnest({words}) AS term FROM model_rows)
  WHERE term IN (SELECT term FROM ext)
),
pairs AS (
  SELECT g.gender, a.term AS term_a, b.term AS term_b
  FROM (SELECT DISTINCT gender FROM model_rows) g, ext a, ext b
),
both_ AS (
  SELECT x.gender, x.term AS term_a, y.term AS term_b, count(*) AS n
  FROM has x JOIN has y ON x.gender = y.gender AND x.id = y.id GROUP BY ALL
),
cnt AS (SELECT gender, term, count(*) AS n FROM has GROUP BY ALL)
SELECT p.gender, p.term_a, p.term_b,
       CASE WHEN p.term_a = p.term_b THEN 0.0
            WHEN coalesce(ca.n, 0) + coalesce(cb.n, 0) - coalesce(b.n, 0) = 0 THEN NULL
            ELSE coalesce(b.n, 0) / (coalesce(ca.n, 0) + coalesce(cb.n, 0) - coalesce(b.n, 0)) END
       AS jaccard
FROM pairs p
LEFT JOIN both_ b ON b.gender = p.gender AND b.term_a = p.term_a AND b.term_b = p.term_b
LEFT JOIN cnt ca ON ca.gender = p.gender AND ca.term = p.term_a
LEFT JOIN cnt cb ON cb.gender = p.gender AND cb.term = p.term_b"""


MODEL_ROWS_SQL = sql_with(MODEL_CTES, "SELECT * FROM model_rows")
ADJECTIVE_VOCABULARY_SQL = sql_with(MODEL_CTES, "SELECT term FROM adj_vocab")
MIXED_VOCABULARY_SQL = sql_with(MODEL_CTES, "SELECT term FROM mixed_vocab")
VOCABULARY_COMPOSITION_SQL = sql_with(MODEL_CTES, """
SELECT coalesce(g.label, 'other') AS gender, p.pos, count(k.term) AS terms
FROM (SELECT DISTINCT gender FROM pool) d
CROSS JOIN (VALUES ('ADJ'), ('NOUN')) p(pos)
LEFT JOIN pool k ON k.gender = d.gender AND k.pos = p.pos
LEFT JOIN glabel g ON g.code = d.gender
GROUP BY ALL""")
FIELD_TERM_FREQUENCY_SQL = sql_with(MODEL_CTES, "SELECT * FROM ftf")
FIELD_VOCABULARY_SQL = sql_with(MODEL_CTES, "SELECT * FROM field_vocab")
ENCODE_TERMS_SQL = sql_with(MODEL_CTES, """
SELECT r.id, r.gender, r.occupation, CASE WHEN r.gender = 'Q6581072' THEN 1 ELSE 0 END AS label,
       coalesce((SELECT list_sort(list(v.idx::INTEGER)) FROM unnest(r.adjectives) u(t)
                 JOIN adj_vocab v ON v.term = u.t), [])::INTEGER[] AS features
FROM model_rows r""")
SPLIT_SIZES_SQL = sql_with(MODEL_CTES, """,
c AS (
  SELECT occupation, count(*) FILTER (WHERE gender = 'Q6581072') AS a,
         count(*) FILTER (WHERE gender = 'Q6581097') AS b FROM model_rows GROUP BY occupation
),
p AS (SELECT occupation, least(a, b) AS n,
             round_even(0.7::DOUBLE * least(a, b), 0)::BIGINT AS n_train FROM c),
q AS (SELECT occupation, n_train, n - n_train AS n_test FROM p
      WHERE n_train > 0 AND n - n_train > 0)
SELECT occupation, g.gender, s.split, CASE WHEN s.split = 'train' THEN n_train ELSE n_test END AS rows
FROM q, (VALUES ('Q6581072'), ('Q6581097')) g(gender), (VALUES ('train'), ('test')) s(split)""")
SCORE_ROWS_SQL = sql_with(MODEL_CTES, "SELECT * FROM scored2")
CONFUSION_MATRIX_SQL = sql_with(MODEL_CTES, """
SELECT a.actual, p.predicted, count(s.id) AS count
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN scored2 s ON s.label = a.actual AND s.prediction = p.predicted
GROUP BY ALL""")
TEST_METRICS_SQL = sql_with(MODEL_CTES, """
SELECT count(*) AS rows, sum(label)::BIGINT AS positives,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       (SELECT avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
        FROM scored2 p, scored2 n WHERE p.label = 1 AND n.label = 0) AS auc
FROM scored2""")
EXTREME_TERMS_SQL = sql_with(MODEL_CTES, _sql_extremes("weights"))
TERM_PRESENCE_SQL = sql_with(MODEL_CTES, _sql_presence("adjectives"))
MIXED_TERM_PRESENCE_SQL = sql_with(MODEL_CTES, _sql_presence("list_concat(adjectives, nouns)"))
EXTREME_TERM_PRESENCE_SQL = sql_with(MODEL_CTES, f"""
SELECT e.side, e.term, p.count_female, p.count_male, p.pct_female, p.pct_male
FROM ({_sql_extremes('weights')}) e JOIN ({_sql_presence('adjectives')}) p ON p.term = e.term""")
TERM_JACCARD_SQL = sql_with(MODEL_CTES, _sql_jaccard("adjectives", "weights"))
MIXED_TERM_JACCARD_SQL = sql_with(MODEL_CTES, _sql_jaccard("list_concat(adjectives, nouns)",
                                                            "mixed_weights"))
TOPIC_SCORES_SQL = sql_with(MODEL_CTES, """,
listed AS (SELECT CASE WHEN weight > 0 THEN 'female' ELSE 'male' END AS side, lower(term) AS word
           FROM weights WHERE weight <> 0),
sizes AS (SELECT side, count(*) AS n FROM listed GROUP BY side),
hits AS (SELECT side, category, count(*) AS h FROM listed JOIN topic_words USING (word) GROUP BY ALL),
grid AS (SELECT s.side, c.category FROM (VALUES ('female'), ('male')) s(side),
         (SELECT DISTINCT category FROM topic_words) c),
sc AS (SELECT g.side, g.category, coalesce(h.h, 0) / z.n AS score
       FROM grid g LEFT JOIN hits h USING (side, category) LEFT JOIN sizes z USING (side))
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY score DESC NULLS LAST, category))::INTEGER AS rank,
       category, score FROM sc QUALIFY rank <= 10""")
