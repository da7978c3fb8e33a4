import math
import os

import pytest
from duck_sql import assert_same, duck

from shelfwise import jobs
from shelfwise.plans import income

CASES = [
    ("census_model_input", income.CENSUS_MODEL_INPUT_SQL),
    ("census_split", income.CENSUS_SPLIT_SQL),
    ("index_census_categories", income.INDEX_CENSUS_CATEGORIES_SQL),
    ("index_income_label", income.INDEX_INCOME_LABEL_SQL),
    ("roc_auc_fixed", income.ROC_AUC_FIXED_SQL),
    ("income_rate_by_group", income.INCOME_RATE_BY_GROUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, data_root, folder, name, sql):
    d = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql)


def test_features_layout(spark, medium_dir):
    rows = jobs.census_features(spark, medium_dir).collect()
    cats = jobs.index_census_categories(spark, medium_dir).collect()
    k_g = sum(1 for r in cats if r["column_name"] == "gender")
    k_r = sum(1 for r in cats if r["column_name"] == "race")
    idx = {(r["column_name"], r["category"]): r["idx"] for r in cats}
    inputs = {r["person_id"]: r for r in jobs.census_model_input(spark, medium_dir).collect()}
    assert rows and all(len(r["features"]) == k_g - 1 + k_r - 1 + 2 for r in rows)
    for r in rows[:200]:
        src = inputs[r["person_id"]]
        want = [0.0] * (k_g - 1 + k_r - 1)
        g, c = idx[("gender", src["gender"])], idx[("race", src["race"])]
        if g < k_g - 1:
            want[g] = 1.0
        if c < k_r - 1:
            want[k_g - 1 + c] = 1.0
        assert list(r["features"]) == want + [float(src["age"]), float(src["education_years"])]


def test_logistic_scores_follow_margin(spark, medium_dir):
    rows = jobs.income_logistic_scores(spark, medium_dir).collect()
    split = {r["person_id"]: r["split"] for r in jobs.census_features(spark, medium_dir).collect()}
    assert {r["person_id"] for r in rows} == {p for p, s in split.items() if s == "test"}
    for r in rows:
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-r["margin"])), abs=1e-12)
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


@pytest.mark.parametrize("name", ["income_logistic_auc", "income_tree_auc", "income_boosted_auc"])
def test_classifier_quality(spark, medium_dir, name):
    row = getattr(jobs, name)(spark, medium_dir).first()
    assert row["n_test"] >= 1000 and row["auc"] > 0.80


def test_compare_classifiers_quality(spark, medium_dir):
    rows = jobs.compare_income_classifiers(spark, medium_dir).collect()
    assert sorted(r["model"] for r in rows) == ["boosted", "forest", "logistic", "tree"]
    assert len({r["n_test"] for r in rows}) == 1 and rows[0]["n_test"] >= 1000
    assert all(r["auc"] > 0.80 for r in rows)


def test_equal_people_are_learned_from_once(spark, medium_dir):
    census = income.load_census(spark, os.path.join(medium_dir, "census.parquet"))
    features = income.featurize(income.split(income.model_input(census)))
    once, twice = income.tally(features), income.tally(features.union(features))
    assert once.count() == twice.count() < features.count()
    assert twice.agg({"n": "sum"}).first()[0] == 2 * features.count()
    aucs = [income.roc_auc(income.fit_and_score(features, rows, "tree")[1]) for rows in (once, twice)]
    assert aucs[0] == pytest.approx(aucs[1], abs=1e-9)


def test_forest_shares_people_out_to_tasks(spark, medium_dir, monkeypatch):
    census = income.load_census(spark, os.path.join(medium_dir, "census.parquet"))
    features = income.featurize(income.split(income.model_input(census))).coalesce(1)
    learned = []

    class Learner:
        def fit(self, train):
            learned.append(train.rdd.getNumPartitions())
            return income.DecisionTreeClassifier(maxDepth=2).fit(train)

    monkeypatch.setitem(income.LEARNERS, "forest", Learner)
    monkeypatch.setattr(income, "PEOPLE_PER_TASK", 1000)
    income.fit_and_score(features, income.tally(features), "forest")
    n_train = features.where("split = 'train'").count()
    assert learned == [-(-n_train // 1000)]


def test_tree_scored_by_raw_output(spark, medium_dir):
    from shelfwise.plans import income
    census = income.load_census(spark, os.path.join(medium_dir, "census.parquet"))
    raw = income.classification_summary(spark, census, "tree", score_column="rawPrediction").first()
    prob = jobs.income_tree_auc(spark, medium_dir).first()
    assert (raw["n_train"], raw["n_test"]) == (prob["n_train"], prob["n_test"])
    assert 0.0 <= raw["auc"] <= 1.0


def test_missing_income_is_near_the_best_fit(spark, medium_dir):
    import numpy as np

    rows = jobs.predict_missing_income(spark, medium_dir).collect()
    census = [r for r in spark.read.parquet(os.path.join(medium_dir, "census.parquet")).collect()
              if None not in (r["age"], r["race"], r["gender"], r["education_years"])]
    known = [r for r in census if r["income"] is not None]
    groups = {c: sorted({r[c].strip(" ") for r in known}) for c in ["gender", "race"]}

    def features(r):
        return [1.0, r["age"] / 50, r["education_years"] / 10] + [
            float(r[c].strip(" ") == g) for c in groups for g in groups[c][1:]]

    x = np.array([features(r) for r in known])
    y = np.array([r["income"].strip(" ") == ">50K" for r in known], float)
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-9 * np.eye(len(w)), x.T @ (y - p))
    unknown = {r["person_id"]: r for r in census if r["income"] is None
               and all(r[c].strip(" ") in groups[c] for c in groups)}
    assert {r["person_id"] for r in rows} == set(unknown) and len(rows) == len(unknown)
    for r in rows:
        assert r["probability"] == pytest.approx(1 / (1 + np.exp(-np.array(features(unknown[r["person_id"]])) @ w)), abs=0.02)
        assert r["above_50k"] == (r["probability"] > 0.5)


def test_missing_income_without_any_known(spark):
    rows = [(1, 30, "x", "y", 10, None)]
    people = spark.createDataFrame(rows, "person_id BIGINT, age INT, race STRING, gender STRING, "
                                         "education_years INT, income STRING")
    assert income.predict_missing(people).collect() == []
    one_class = spark.createDataFrame([*rows, (2, 40, "x", "y", 9, ">50K"), (3, 41, "x", "y", 9, ">50K")], people.schema)
    assert [r["person_id"] for r in income.predict_missing(one_class).collect()] == [1]


def test_error_rates_per_group(spark, medium_dir):
    audit = jobs.audit_income_errors(spark, medium_dir).collect()
    people = {r["person_id"]: (r["gender"], r["race"]) for r in jobs.census_model_input(spark, medium_dir).collect()}
    groups = {}
    for r in jobs.income_logistic_scores(spark, medium_dir).collect():
        groups.setdefault(people[r["person_id"]], []).append((r["label"], r["prediction"]))
    assert {(r["gender"], r["race"]) for r in audit} == set(groups)
    for r in audit:
        rows = groups[r["gender"], r["race"]]
        denied = [p == 0.0 for label, p in rows if label == 1.0]
        granted = [p == 1.0 for label, p in rows if label == 0.0]
        assert (r["n"], r["n_positive"], r["n_predicted"]) == (len(rows), len(denied), sum(p for _, p in rows))
        assert r["false_negative_rate"] == (pytest.approx(sum(denied) / len(denied)) if denied else None)
        assert r["false_positive_rate"] == (pytest.approx(sum(granted) / len(granted)) if granted else None)
