"""Plans that train models and evaluate the frozen model on the labelled posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve import schemas
from postsieve.functions import documents
from postsieve.jobs import train
from postsieve.models import moderator, training, tuning
from postsieve.models.calibration import Calibration
from postsieve.models.portable import fit_portable
from postsieve.models.vocabulary import fit_vocabulary
from postsieve.operators import records
from postsieve.operators.cleaning import Cleaner
from postsieve.operators.frames import create_local_df
from postsieve.operators.posts import VERDICT_FIELD
from postsieve.plans.dataset import Dataset, Workspace
from postsieve.plans.serving import serve_saved_model
from postsieve.reports import evaluation
from postsieve.scratch import stashed
from postsieve.sources.files import Location
from postsieve.streaming import services


def fit_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the vocabulary and IDF weights on the training set, save them and read them back."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "fit-tfidf")
    train_df, _ = training.split(data.examples())
    vocab_location = Location(spark, workspace.new_path("vocabulary"))
    fit_vocabulary(train_df).write.parquet(vocab_location.path)
    return vocab_location.read(schemas.FITTED_TERM)


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression model, and return its test set predictions."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.anew(spark, "train-linear")
    examples = _prepare_examples(data, workspace, data.cleaner())
    return train.train_and_test(
        examples, training.train_linear, workspace.path("model")
    )


def train_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a boosted tree model, and return its test set predictions."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.anew(spark, "train-boosted")
    examples = _prepare_examples(data, workspace, data.cleaner())
    return train.train_and_test(
        examples, training.train_boosted, workspace.path("model")
    )


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the penalty by five-fold cross-validation, save the best model and return all trials."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.anew(spark, "tune")
    trials = train.tune(
        _prepare_examples(data, workspace, data.cleaner()), workspace.path("model")
    )
    best = tuning.select_best_penalty(trials)
    rows = [
        (str(t.penalty), t.fold, t.posts, t.log_loss, t.penalty == best) for t in trials
    ]
    schema = "penalty string, fold int, posts long, log_loss double, chosen boolean"
    return create_local_df(spark, rows, schema)


def train_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labelled posts, then classify the raw stream with the saved model."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "train-and-serve")
    cleaner = data.cleaner()
    target = workspace.topic("result")
    classifier = train.load_or_train(
        Location(spark, workspace.folder),
        "model",
        lambda: training.train_linear(_prepare_examples(data, workspace, cleaner)),
    )

    def classify(batch: DataFrame) -> DataFrame:
        predictions = training.predict(moderator.preprocess(batch, cleaner), classifier)
        return predictions.withColumnRenamed("predicted", VERDICT_FIELD)

    services.relay(
        workspace.consumer("serve", data.topic("raw")), classify, target
    ).awaitTermination()
    return target.messages().select(
        *records.source_position(),
        *documents.string_columns("message", "preprocessed_text"),
        documents.member("message", "score").cast("double").alias("score"),
        documents.boolean("message", VERDICT_FIELD).alias(VERDICT_FIELD),
    )


def train_portable_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model with its word lists, and return test set class probabilities."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.anew(spark, "train-portable")
    labelled_df = data.table("labelled_posts", spread=True)
    quarantine = workspace.table("set_aside", schemas.LABELLED_POST)
    return train.train_portable(
        labelled_df, data.cleaning_stage(), workspace.path("model"), quarantine
    )


def predict_post_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a self-contained multiclass model and use it to predict each raw post's class."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "predict-classes")
    labelled_df = data.table("labelled_posts", spread=True).filter(training.is_usable())

    def fit_and_save(path: str) -> None:
        fit_portable(labelled_df, data.cleaning_stage()).save(path)

    Location(spark, workspace.folder).commit("model", fit_and_save)
    return serve_saved_model(workspace, data.topic("raw"), workspace.path("model"))


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the frozen model against the human labels, per post type."""
    data = Dataset(spark, data_dir)
    return evaluation.evaluate(data.model().score(data.examples()))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frozen model's precision and recall at each score threshold."""
    data = Dataset(spark, data_dir)
    return evaluation.threshold_curve(data.model().score(data.examples()))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and apply a probability calibration for the frozen model's scores."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.open(spark, "calibrate")
    scored_df = stashed(
        data.model().score(data.examples()).select("label_id", "score", "actual")
    )
    calibration = Calibration.fit(scored_df)
    calibration.save(spark, workspace.new_path("calibration"))
    probability = calibration.probability(F.col("score")).alias("probability")
    return scored_df.select("label_id", "score", probability)


def _prepare_examples(
    data: Dataset, workspace: Workspace, cleaner: Cleaner
) -> DataFrame:
    quarantine = workspace.table("set_aside", schemas.LABELLED_POST)
    return train.prepare_training_data(
        data.table("labelled_posts", spread=True), cleaner, quarantine
    )
