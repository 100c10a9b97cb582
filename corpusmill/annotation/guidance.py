"""Use a language model to propose label classes and draft annotation guidelines."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, isnotnull, isnull, lit

from corpusmill.annotation.chat import LanguageModel, call_with_retries, try_call_model
from corpusmill.annotation.task import SENTIMENT, AnnotationTask
from corpusmill.functions.expressions import total
from corpusmill.functions.labels import SENTIMENT_LABELS
from corpusmill.functions.text import is_blank
from corpusmill.operators.joins import join_null_safe, create_local_dataframe
from corpusmill.operators.ranking import DEFAULT_SEED, top_rows_per_group
from corpusmill.operators.sampling import draw
from corpusmill.storage.workspace import stage

# Minimum label confidence for a text to be used as an example in the guide.
EXAMPLE_CONFIDENCE = 0.85


def _to_json_lines(df: DataFrame) -> str:
    """Collect a small DataFrame and serialize it as JSON Lines for use in a prompt."""
    return "\n".join(
        json.dumps(row.asDict(), ensure_ascii=False) for row in df.collect()
    )


def select_confident_examples(
    labeled: DataFrame,
    labels: Sequence[str] = SENTIMENT_LABELS,
    per_label: int = 5,
    min_confidence: float = EXAMPLE_CONFIDENCE,
) -> DataFrame:
    """Return the first high-confidence texts per label by ``text_id``, with their ``rank``."""
    is_eligible = col("auto_label").isin(*labels) & (
        col("confidence") >= min_confidence
    )
    candidates = labeled.filter(is_eligible & isnotnull("text"))
    examples = top_rows_per_group(candidates, ["auto_label"], ["text_id"], per_label)
    return examples.select("auto_label", "rank", "text_id", "text")


def draft_guide(
    labeled: DataFrame,
    model: LanguageModel,
    task: AnnotationTask = SENTIMENT,
    n_hard_cases: int = 10,
) -> str:
    """Prompt the model for a Markdown annotation guide using high- and low-confidence examples."""
    columns = [
        col("auto_label").alias("label"),
        task.excerpt(col("text")).alias("text"),
    ]
    examples = select_confident_examples(labeled, task.labels).orderBy(
        "auto_label", "rank"
    )
    # Confidence 0 indicates a failed annotation, not an ambiguous text.
    is_uncertain = (col("confidence") > 0) & (col("confidence") < task.threshold)
    hard_cases = draw(
        labeled.filter(is_uncertain & ~is_blank("text")), "text_id", n_hard_cases
    )
    prompt = (
        f"Write an annotation guide in Markdown for the task of {task.description}.\n"
        f"The labels are: {', '.join(task.labels)}.\n"
        "Give each label a section headed '## <label>' that defines it in a few sentences, quotes "
        "at least three examples and tells it apart from the other labels. Add a section "
        "'## General rules' on ambiguous texts, and a section '## Edge cases' that decides at "
        "least five hard texts and gives the reasons.\n\n"
        f"Confidently labelled texts:\n{_to_json_lines(examples.select(*columns))}\n\n"
        f"Texts that were labelled with doubt:\n{_to_json_lines(hard_cases.select(*columns))}\n"
    )
    if guide := call_with_retries(model, prompt, task.max_attempts):
        return guide.strip() + "\n"
    raise RuntimeError("The language model wrote no annotation guide.")


def _parse_proposal(reply: str) -> list[tuple[str, str, str]]:
    """Return (label, description, overall assessment) per proposed class, or [] if malformed."""
    try:
        proposal = json.loads(reply[reply.index("{") : reply.rindex("}") + 1])
        classes = {
            str(item["label"]): str(item.get("description", ""))
            for item in proposal["classes"]
        }
        return [
            (*entry, str(proposal.get("assessment", ""))) for entry in classes.items()
        ]
    except (ValueError, TypeError, KeyError):
        return []


def propose_classes(
    df: DataFrame,
    model: LanguageModel,
    task: AnnotationTask = SENTIMENT,
    sample_size: int = 100,
    seed: int = DEFAULT_SEED,
    max_prompt_labels: int = 50,
) -> DataFrame:
    """Prompt the model to assess the existing labels on a sample of texts and propose classes.

    Returns one row per proposed ``label`` with its ``description``, its current row count
    ``n_existing``, an ``is_new`` flag and the model's ``assessment`` of the existing labels. The
    prompt lists the ``max_prompt_labels`` most frequent labels and summarizes the rest as a label
    count and a row count.
    """
    texts = df.filter(~is_blank("text"))
    label_counts = stage(texts.groupBy("label").agg(count("*").alias("n_existing")))
    top_labels = label_counts.orderBy(desc("n_existing"), "label").limit(
        max_prompt_labels
    )
    other_counts = join_null_safe(
        label_counts, top_labels.select("label"), ["label"], "left_anti"
    ).agg(count("*").alias("n_other_labels"), total("n_existing").alias("n_existing"))
    excerpts = texts.select("row_id", "label", task.excerpt(col("text")).alias("text"))
    sample = draw(excerpts, "row_id", sample_size, seed).select("label", "text")
    prompt = (
        f"A corpus is to be labelled for {task.description}. Judge how well its existing labels "
        "fit the texts, and propose the classes that it should have; they may be new. Reply with "
        'only a JSON object of the form {"assessment": "...", "classes": [{"label": "...", '
        '"description": "..."}]}.\n\n'
        f"Rows per existing label (null is unlabelled):\n{_to_json_lines(top_labels)}\n"
        f"{_to_json_lines(other_counts)}\n\n"
        f"A random sample of the texts:\n{_to_json_lines(sample)}\n"
    )
    for _ in range(task.max_attempts):
        if proposal := _parse_proposal(try_call_model(model, prompt) or ""):
            break
    else:
        raise RuntimeError("The language model proposed no classes.")
    schema = "label string, description string, assessment string"
    return (
        create_local_dataframe(df.sparkSession, proposal, schema)
        .join(label_counts, "label", "left")
        .select(
            "label",
            "description",
            coalesce("n_existing", lit(0)).alias("n_existing"),
            isnull("n_existing").alias("is_new"),
            "assessment",
        )
    )
