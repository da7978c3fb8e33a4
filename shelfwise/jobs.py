"""Named jobs over a folder of input tables.

Each function takes ``(spark, data_dir)``, reads the Parquet tables it needs from
``data_dir`` with declared schemas and returns the job's result as a DataFrame.
Jobs that publish tables write them under :func:`shelfwise.session.job_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans import (baseline, cleaning, evaluation, factorization, feed_models, income, publishing,
                    regression, reports, similar, splits)
from .session import job_dir
from .sources.staging import stage
from .sources.tables import Tables
from .streaming import feed


# Cleaning ------------------------------------------------------------------------

def parse_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reader's location split into city, state and country; nobody dropped."""
    return cleaning.parse_locations(Tables(spark, data_dir).readers)


def explicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings without implicit zeros and missing values."""
    return cleaning.explicit_ratings(Tables(spark, data_dir).book_ratings)


def cast_book_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's text year read as a whole number, null when it is not one."""
    return cleaning.cast_book_years(Tables(spark, data_dir).books)


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings whose reader and book both survive cleaning."""
    t = Tables(spark, data_dir)
    return cleaning.clean_ratings(t.readers, t.books, t.book_ratings)


def clean_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable readers in the chosen country that keep at least one clean rating."""
    t = Tables(spark, data_dir)
    clean = cleaning.clean_ratings(t.readers, t.books, t.book_ratings)
    return cleaning.clean_readers(t.readers, clean)


def clean_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books with a publisher that keep at least one clean rating."""
    t = Tables(spark, data_dir)
    clean = cleaning.clean_ratings(t.readers, t.books, t.book_ratings)
    return cleaning.clean_books(t.books, clean)


def rating_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete row of reader and book attributes per clean rating."""
    t = Tables(spark, data_dir)
    return cleaning.rating_feature_table(t.readers, t.books, t.book_ratings)


# Profiles and reports ----------------------------------------------------------

def _clean(t: Tables) -> DataFrame:
    return cleaning.clean_ratings(t.readers, t.books, t.book_ratings)


def _clean_staged(t: Tables) -> DataFrame:
    """Clean ratings written once, for jobs that read them three times or more."""
    return stage(_clean(t), "clean_ratings")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every input table."""
    t = Tables(spark, data_dir)
    names = ["readers", "books", "book_ratings", "rating_feed", "census", "wanted_readers"]
    return reports.row_counts({n: getattr(t, n) for n in names})


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the three raw dumps, NaN counted apart."""
    t = Tables(spark, data_dir)
    return reports.null_counts(t.readers, t.books, t.book_ratings)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readers and books in the catalogues and among explicit ratings."""
    t = Tables(spark, data_dir)
    return reports.distinct_counts(t.readers, t.books, t.book_ratings)


def ratings_per_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings per reader."""
    return reports.ratings_per_reader(_clean(Tables(spark, data_dir)))


def most_active_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five readers with the most clean ratings."""
    return reports.most_active_readers(_clean(Tables(spark, data_dir)))


def book_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rating count and mean per book."""
    return reports.book_mean_rating(_clean(Tables(spark, data_dir)))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings per value 0..10 (and null), with their share."""
    return reports.rating_distribution(Tables(spark, data_dir).book_ratings)


def rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of raw ratings, zeros included."""
    return reports.rating_quartiles(Tables(spark, data_dir).book_ratings)


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five books in isbn order."""
    return reports.book_preview_first(Tables(spark, data_dir).books)


def last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last five books in isbn order."""
    return reports.book_preview_last(Tables(spark, data_dir).books)


def blank_state_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers whose parsed state is the empty string."""
    return reports.blank_state_count(Tables(spark, data_dir).readers)


def readers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers, and readers with an age, per parsed country."""
    return reports.readers_per_country(Tables(spark, data_dir).readers)


def top_books_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most-rated books among readers of each country."""
    t = Tables(spark, data_dir)
    return reports.top_books_per_country(t.readers, t.book_ratings)


def publisher_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean books, ratings and mean rating per publisher."""
    t = Tables(spark, data_dir)
    clean = _clean(t)
    return reports.publisher_rating_summary(cleaning.clean_books(t.books, clean), clean)


def age_band_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readers, ratings and mean rating per ten-year age band."""
    t = Tables(spark, data_dir)
    clean = _clean(t)
    return reports.age_band_rating_stats(cleaning.clean_readers(t.readers, clean), clean)


def duplicate_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader-book pairs rated more than once in the raw dump."""
    return reports.duplicate_rating_report(Tables(spark, data_dir).book_ratings)


def orphan_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings that name no reader or no book."""
    t = Tables(spark, data_dir)
    return reports.orphan_rating_report(t.readers, t.books, t.book_ratings)


def sql_top_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-rated clean books, by SQL over named clean tables."""
    t = Tables(spark, data_dir)
    clean = _clean(t)
    return reports.sql_top_books(spark, clean, cleaning.clean_books(t.books, clean))


# Splits, codes and the item-mean baseline --------------------------------------

def _split(t: Tables) -> DataFrame:
    return splits.rating_split(_clean(t))


def _split_staged(t: Tables) -> DataFrame:
    return stage(_split(t), "rating_split")


def rating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings with a repeatable 80/20 train/test label."""
    return _split(Tables(spark, data_dir))


def nested_rating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 20% sample of the feature table, split again 80/20."""
    t = Tables(spark, data_dir)
    features = cleaning.rating_feature_table(t.readers, t.books, t.book_ratings)
    return splits.nested_split(features).select("user_id", "isbn", "rating", "split")


def encode_reader_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense INT codes for the readers of the clean ratings."""
    return splits.reader_codes(_clean(Tables(spark, data_dir)))


def encode_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense INT codes for the books of the clean ratings."""
    return splits.isbn_codes(_clean(Tables(spark, data_dir)))


def stable_isbn_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed codes of all isbns that never change as data grows, and which isbns collide."""
    t = Tables(spark, data_dir)
    return splits.hashed_isbn_codes(t.books, t.book_ratings)


def item_mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of predicting each book's mean training rating."""
    return baseline.holdout_rmse(_split(Tables(spark, data_dir)))


def per_book_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline's mean squared error per test book."""
    return baseline.per_book_mse(_split(Tables(spark, data_dir)))


def baseline_macro_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean over books of the baseline's per-book error."""
    return baseline.macro_mse(_split(Tables(spark, data_dir)))


def baseline_top_five_unread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unrated clean books with the best mean rating per requested reader."""
    t = Tables(spark, data_dir)
    clean = _clean_staged(t)
    return baseline.top_unread(t.wanted_readers, cleaning.clean_books(t.books, clean), clean)


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most-rated unread clean books per requested reader without a clean rating."""
    t = Tables(spark, data_dir)
    clean = _clean_staged(t)
    return baseline.cold_start(t.wanted_readers, cleaning.clean_books(t.books, clean), clean, t.book_ratings)


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean book, the five books that share most of its readers."""
    t = Tables(spark, data_dir)
    return similar.similar_books(_clean_staged(t), t.books)


def recommendation_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out books found by the top fives of popularity, mean rating and factor model."""
    return evaluation.hit_rates(spark, _split_staged(Tables(spark, data_dir)))


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each requested reader has rated, with titles."""
    t = Tables(spark, data_dir)
    return baseline.reading_history(t.wanted_readers, _clean(t), t.books)


def unseen_book_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean books each requested reader has and has not rated."""
    t = Tables(spark, data_dir)
    clean = _clean(t)
    return baseline.unseen_book_counts(t.wanted_readers, clean, cleaning.clean_books(t.books, clean))


# Income classification -----------------------------------------------------------

def _census(spark: SparkSession, data_dir: str) -> DataFrame:
    return income.load_census(spark, Tables(spark, data_dir).path("census"))


def census_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five modelling columns of the census, trimmed, complete rows only."""
    return income.model_input(_census(spark, data_dir))


def census_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 70/30 split of the census modelling rows."""
    return income.split(income.model_input(_census(spark, data_dir))).select("person_id", "split")


def index_census_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and race numbered by training frequency."""
    return income.category_index(income.split(income.model_input(_census(spark, data_dir))))


def index_income_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income classes numbered by training frequency (commonest is 0)."""
    return income.label_index(income.split(income.model_input(_census(spark, data_dir))))


def census_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and feature array per census modelling row, encoders fitted on train."""
    return income.features_table(income.split(income.model_input(_census(spark, data_dir))))


def income_logistic_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression: fit on train, ROC AUC on test."""
    return income.classification_summary(spark, _census(spark, data_dir), "logistic")


def income_tree_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decision tree: fit on train, ROC AUC of its class-1 probability on test."""
    return income.classification_summary(spark, _census(spark, data_dir), "tree")


def income_forest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree random forest: fit on train, ROC AUC on test."""
    return income.classification_summary(spark, _census(spark, data_dir), "forest")


def income_boosted_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees: fit on train, ROC AUC on test."""
    return income.classification_summary(spark, _census(spark, data_dir), "boosted")


def compare_income_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four classifiers' AUC on one shared split and encoding."""
    return income.compare_classifiers(spark, _census(spark, data_dir))


def income_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test person: logistic margin, probability and predicted class."""
    return income.logistic_scores(_census(spark, data_dir))


def audit_income_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the logistic model wrongly grants or denies a high income, per gender and race."""
    return income.error_rates(income.logistic_scores(_census(spark, data_dir), *income.CATEGORICAL), income.CATEGORICAL)


def predict_missing_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a high income for each person whose income is unknown."""
    return income.predict_missing(_census(spark, data_dir))


def roc_auc_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the fixed score age + 4 * education_years."""
    return income.fixed_score_auc(_census(spark, data_dir))


def income_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share above the income threshold per gender and race."""
    return income.income_rate_by_group(_census(spark, data_dir))


# Matrix factorization ---------------------------------------------------------------

def als_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final factor-model settings fitted on train rows, RMSE on test rows."""
    return factorization.holdout_rmse(spark, _split_staged(Tables(spark, data_dir)))


def als_sweep_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE for rank 16..36."""
    return factorization.sweep(spark, _split_staged(Tables(spark, data_dir)), "rank")


def als_sweep_reg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE for six regularization values."""
    return factorization.sweep(spark, _split_staged(Tables(spark, data_dir)), "reg")


def als_sweep_iters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE for 8..20 iterations."""
    return factorization.sweep(spark, _split_staged(Tables(spark, data_dir)), "iterations")


def best_als_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-error trial of each sweep, earliest on ties."""
    split = _split_staged(Tables(spark, data_dir))
    trials = {name: factorization.sweep(spark, split, grid)
              for name, grid in [("rank", "rank"), ("reg", "reg"), ("iterations", "iterations")]}
    return factorization.best_trials(trials)


def _final_model(t: Tables):
    clean = _clean_staged(t)
    codes = factorization.Codes.of(clean)
    coded = codes.encode(clean)
    return factorization.fit(coded), codes, coded, clean


def recommend_all_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five unrated books for every reader of the clean ratings."""
    model, codes, coded, clean = _final_model(Tables(spark, data_dir))
    return factorization.recommend_unread(model, coded, clean, codes)


def als_factor_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model's factor vectors under the original reader and book ids."""
    model, codes, _, _ = _final_model(Tables(spark, data_dir))
    return factorization.factor_table(model, codes)


def _inputs(t: Tables) -> str:
    return factorization.fingerprint(t.readers, t.books, t.book_ratings)


def recommend_unread_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole recommendation job for the requested readers; returns the published
    recommendations (model, history and unknown readers are published beside them)."""
    t = Tables(spark, data_dir)
    clean = _clean_staged(t)
    root = job_dir(spark, "recommend_unread_books", data_dir)
    run_dir = factorization.recommendation_job(spark, clean, cleaning.clean_books(t.books, clean),
                                               t.wanted_readers, root, _inputs(t))
    return spark.read.parquet(f"{run_dir}/recommendations")


def _saved_run(t: Tables, clean: DataFrame, books: DataFrame) -> str:
    """The newest run with a model of these same tables; the whole recommendation job
    runs first only if there is none."""
    root = job_dir(t.spark, "recommend_unread_books", t.data_dir)
    inputs = _inputs(t)
    return (factorization.saved_run(t.spark, root, inputs)
            or factorization.recommendation_job(t.spark, clean, books, t.wanted_readers, root, inputs))


def recommend_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the requested readers from the saved model of these same tables."""
    t = Tables(spark, data_dir)
    clean = _clean_staged(t)
    books = cleaning.clean_books(t.books, clean)
    return factorization.recommend_from(spark, _saved_run(t, clean, books), clean, books, t.wanted_readers)


def recommend_to_new_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five books for each reader known only from the feed, fitted into the saved model."""
    t = Tables(spark, data_dir)
    clean = _clean_staged(t)
    model, codes = factorization.load(spark, f"{_saved_run(t, clean, cleaning.clean_books(t.books, clean))}/model")
    seen = t.book_ratings.select("user_id", "isbn").union(t.rating_feed.select("user_id", "isbn"))
    best = feed_models.recommend_to_new(model, codes, clean, feed.clean_events(t.rating_feed, t.readers, t.books), seen)
    return (best.join(t.books.select("isbn", "title", "image_url_m"), "isbn")
                .select("user_id", "rank", "isbn", "score", "n_rated", "title", "image_url_m"))


def retrain_on_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the factor model with and without the feed on the feed's newest ratings;
    the better model is saved."""
    t = Tables(spark, data_dir)
    run_dir = feed_models.retraining_job(spark, t.readers, t.books, t.book_ratings, t.rating_feed,
                                         feed.clean_events(t.rating_feed, t.readers, t.books),
                                         job_dir(spark, "retrain_on_feed", data_dir))
    return spark.read.parquet(f"{run_dir}/comparison")


def als_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final model saved with its dictionaries and loaded back: both scores per pair."""
    from .sources.published import new_run
    folder = new_run(job_dir(spark, "als_model_roundtrip", data_dir))
    return factorization.roundtrip(spark, _clean_staged(Tables(spark, data_dir)), folder)


# Rating regression and model comparison -----------------------------------------

def _features(t: Tables) -> DataFrame:
    return cleaning.rating_feature_table(t.readers, t.books, t.book_ratings)


def _nested_train(t: Tables) -> DataFrame:
    return splits.nested_split(_features(t)).where("split = 'train'")


def index_rating_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author, title, publisher, city and state numbered by training frequency."""
    return regression.category_index(_nested_train(Tables(spark, data_dir)))


def rating_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating values numbered by training frequency (the original regression label)."""
    return regression.label_index(_nested_train(Tables(spark, data_dir)))


def forest_rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree random forest on reader and book attributes; held-out RMSE."""
    return regression.regression_summary(spark, splits.nested_split(_features(Tables(spark, data_dir))),
                                         "forest")


def boosted_rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds of boosted trees on reader and book attributes; held-out RMSE."""
    return regression.regression_summary(spark, splits.nested_split(_features(Tables(spark, data_dir))),
                                         "boosted")


def compare_rating_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS, item-mean baseline, forest and boosted trees on one shared test set."""
    return regression.compare_models(spark, splits.rating_split(_features(Tables(spark, data_dir))))


# Writing the clean tables ---------------------------------------------------------

def clean_book_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole cleaning job: publish the three clean tables; returns their row counts."""
    t = Tables(spark, data_dir)
    run_dir = publishing.write_clean_tables(spark, t.readers, t.books, t.book_ratings,
                                            job_dir(spark, "clean_book_dump", data_dir))
    return publishing.clean_dump_counts(spark, run_dir)


def refresh_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rating feed to the dump and publish the three clean tables anew;
    returns the clean ratings with their source, 'feed' or 'dump'."""
    t = Tables(spark, data_dir)
    merged = cleaning.merge_feed(t.book_ratings, t.rating_feed)
    run_dir = publishing.write_clean_tables(spark, t.readers, t.books, merged,
                                            job_dir(spark, "refresh_clean_tables", data_dir), profile=False)
    return spark.read.parquet(f"{run_dir}/clean_ratings")


def repair_rating_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mend misspelt isbns and settle repeated pairs of the dump; rows that cannot be
    settled are published beside the result, with the reason."""
    t = Tables(spark, data_dir)
    run_dir = publishing.write_repaired_ratings(spark, t.readers, t.books, t.book_ratings,
                                                job_dir(spark, "repair_rating_dump", data_dir))
    return spark.read.parquet(f"{run_dir}/ratings")


def merge_book_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool the ratings of books that are editions of one work; the work of every isbn is
    published beside the result."""
    t = Tables(spark, data_dir)
    run_dir = publishing.write_works(spark, t.books, t.book_ratings, job_dir(spark, "merge_book_editions", data_dir))
    return spark.read.parquet(f"{run_dir}/works")


def write_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three clean tables as UTF-8 CSV folders; returns clean books read back."""
    t = Tables(spark, data_dir)
    run_dir = publishing.write_clean_tables(spark, t.readers, t.books, t.book_ratings,
                                            job_dir(spark, "write_clean_csv", data_dir),
                                            fmt="csv", profile=False)
    return publishing.read_clean_books_csv(spark, run_dir)


# Approximate summaries --------------------------------------------------------------

def approx_distinct_readers_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct readers per book among explicit ratings."""
    return reports.approx_distinct_readers_per_book(Tables(spark, data_dir).book_ratings)


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of explicit ratings."""
    return reports.approx_rating_quantiles(Tables(spark, data_dir).book_ratings)


def approx_frequent_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books drawing at least 0.5% of explicit ratings."""
    return reports.approx_frequent_books(Tables(spark, data_dir).book_ratings)


# Rating feed ------------------------------------------------------------------------

# A pattern, as the file source takes a folder or a pattern but no single file's path.
FEED = "rating_feed.parque[t]"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.read_feed(spark, f"{data_dir}/{FEED}")


def stream_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into an accepted-ratings table (quarantine beside it)."""
    t = Tables(spark, data_dir)
    return feed.ingest(_feed(spark, data_dir), t.readers, t.books,
                       job_dir(spark, "stream_ratings_ingest", data_dir))


def stream_latest_rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table of each reader's current rating per book."""
    return feed.latest_ratings(_feed(spark, data_dir),
                               job_dir(spark, "stream_latest_rating_upsert", data_dir))


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the dump's cleaning rules into clean ratings."""
    t = Tables(spark, data_dir)
    return feed.clean_feed(_feed(spark, data_dir), t.readers, t.books,
                           job_dir(spark, "stream_clean_feed", data_dir))


def stream_book_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and mean of explicit ratings per book, from the feed."""
    return feed.book_running_mean(_feed(spark, data_dir),
                                  job_dir(spark, "stream_book_running_mean", data_dir))


def stream_hourly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per hour of rating time, late events in their own hour."""
    return feed.hourly_rating_counts(_feed(spark, data_dir),
                                     job_dir(spark, "stream_hourly_rating_counts", data_dir))


def late_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of rating time: events, late arrivals and the worst delay."""
    return feed.late_arrival_summary(Tables(spark, data_dir).rating_feed)


def stream_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined feed events per reason, after the ingest stream has caught up."""
    stream_ratings_ingest(spark, data_dir)
    return feed.quarantine_report(spark, job_dir(spark, "stream_ratings_ingest", data_dir))


def reader_activity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers and clean ratings per power-of-two band of history size."""
    return reports.reader_activity_bands(_clean(Tables(spark, data_dir)))
