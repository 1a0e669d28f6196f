"""Jobs that train, save and evaluate models, or run inference with a saved model."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from repolink.errors import InvalidInput
from repolink.jobs.workspace import Run, Workspace
from repolink.learning import charsets, letters, suggestions
from repolink.operators.files import TREE_KEYS
from repolink.operators.forges import HashedForge
from repolink.scaling import materialize, with_match_flag

logger = logging.getLogger(__name__)

JOB_NAME = "training"


def train_charset_model(run: Run, files: DataFrame) -> DataFrame:
    """Train the charset classifier on labelled files and use it to decode all legacy text files."""
    legacy_files = charsets.select_legacy_files(files)
    model = run.store("charset_model", JOB_NAME, charsets.train(legacy_files))
    converted = run.store(
        "legacy_texts", JOB_NAME, charsets.convert(legacy_files, model)
    )
    accuracy = run.store(
        "charset_accuracy", JOB_NAME, charsets.held_out_accuracy(converted)
    )
    logger.info("run %s, held-out accuracy: %s", run.id, accuracy.collect())
    return converted


def train_letter_model(
    run: Run, files: DataFrame, candidate_charsets: Sequence[str]
) -> letters.LetterModel:
    """Update the workspace's letter counts and build a model for the candidate charsets."""
    counts_table = run.workspace.table("letter_counts")
    label = run.label("letters")
    counts = counts_table.commit(
        label, lambda: letters.count_letters(files, counts_table.latest())
    )
    return letters.LetterModel(counts, candidate_charsets)


def train_suggestion_model(run: Run, forge: HashedForge) -> DataFrame:
    """Train the suggestion model on existing links and suggest a project for every repository."""
    forge.snapshot.require("repo_links", *forge.tables)
    labelled_pairs = materialize(suggestions.get_labelled_pairs(forge), "known")
    candidates = materialize(suggestions.generate_candidates(forge), "leads")
    model = run.store(
        "suggestion_model", JOB_NAME, suggestions.train(candidates, labelled_pairs)
    )

    predictions = suggestions.suggest_projects(forge.repos, candidates, model)
    flagged = with_match_flag(
        predictions,
        labelled_pairs.filter("held_out"),
        "repo_id",
        "held_out",
        unique=True,
    )
    stored_predictions = run.store("suggestions", JOB_NAME, flagged)
    hit_rates = suggestions.held_out_hit_rates(
        forge, stored_predictions, labelled_pairs
    )
    hit_rates = run.store("suggestion_hit_rates", JOB_NAME, hit_rates)
    logger.info("run %s, held-out hit rates: %s", run.id, hit_rates.collect())
    return stored_predictions


def predict_charsets(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Predict the charset of each legacy text file with the latest saved model and decode it."""
    model = _load_latest_model(workspace, "charset_model")
    converted = charsets.convert(charsets.select_legacy_files(files), model)
    return converted.select(*TREE_KEYS, "path", "charset", "text")


def predict_projects(workspace: Workspace, forge: HashedForge) -> DataFrame:
    """Return each repository's most likely project and its score, using the latest saved model."""
    model = _load_latest_model(workspace, "suggestion_model")
    return suggestions.suggest_projects(
        forge.repos, suggestions.generate_candidates(forge), model
    )


def _load_latest_model(workspace: Workspace, table_name: str) -> DataFrame:
    model = workspace.table(table_name).latest()
    if model is None:
        raise InvalidInput(f"{workspace.folder} has no {table_name}; train it first")
    return model
