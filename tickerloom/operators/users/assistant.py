"""Batch LLM inference on chat messages, run on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, concat_ws, lit

from tickerloom.functions.text import null_if_empty

CompletionFn = Callable[[Sequence[str]], Sequence[str]]

INSTRUCTIONS = (
    "You help users of a share-portfolio service with questions about investing. "
    "Answer briefly, in the user's language, and take figures only from the market data given."
)
QUESTION_LABEL = "Question: "


def build_prompts(contexts: DataFrame) -> DataFrame:
    """Build a `prompt` per message from the instructions, optional market context and question."""
    question = concat(lit(QUESTION_LABEL), "message")
    prompt = concat_ws("\n\n", lit(INSTRUCTIONS), null_if_empty("context"), question)
    return contexts.select("request_id", prompt.alias("prompt"))


def run_batch_inference(
    prompts: DataFrame, load_model: Callable[[], CompletionFn], batch_size: int = 32
) -> DataFrame:
    """Return each distinct `prompt` with the model's `reply`, or the `error` its batch raised.

    `load_model` runs once per task and returns a function from prompts to replies. Model calls
    cost money and may be nondeterministic, so write the result to storage before reusing it.
    """

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        completion_fn = load_model()
        schema = pa.schema({name: pa.string() for name in ("prompt", "reply", "error")})
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                prompt_batch = batch["prompt"].slice(start, batch_size).to_pylist()
                try:
                    results = zip(
                        prompt_batch, completion_fn(prompt_batch), strict=True
                    )
                    rows = [
                        {"prompt": prompt, "reply": reply} for prompt, reply in results
                    ]
                except Exception as error:
                    rows = [
                        {"prompt": prompt, "error": repr(error)}
                        for prompt in prompt_batch
                    ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    distinct_prompts = prompts.select("prompt").distinct()
    return distinct_prompts.mapInArrow(
        infer_partition, "prompt string, reply string, error string"
    )
