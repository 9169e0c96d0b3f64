"""Review scoring with a pretrained transformer exported to ONNX.

The model folder must be on shared storage and contain ``model.onnx`` and ``tokenizer.json``. The
model takes ``input_ids``, plus ``attention_mask`` and ``token_type_ids`` if it declares them,
and returns five logits, one per star rating. Executors need ``onnxruntime`` and ``tokenizers``.
"""

from functools import partial

import numpy as np
from pyspark.sql import SparkSession

from lodgemart.operators.star_models import (
    MODEL_INPUT_TOKENS,
    STARS,
    BatchModel,
    Scorer,
)
from lodgemart.sources.paths import exists, qualify_path
from lodgemart.sources.task_files import open_file

NETWORK_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"

# Maps each ONNX input name to the corresponding attribute of a tokenizer encoding.
_INPUTS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}
_PROVIDERS = ("CUDAExecutionProvider", "CPUExecutionProvider")


def pretrained_model(
    spark: SparkSession,
    folder: str,
    batch_size: int = 64,
    input_limit: int = MODEL_INPUT_TOKENS,
) -> BatchModel:
    """Return the model in ``folder``. Input texts are truncated to ``input_limit`` tokens."""
    for name in (NETWORK_FILE, TOKENIZER_FILE):
        if not exists(spark, f"{folder}/{name}"):
            raise FileNotFoundError(f"The model folder {folder} has no {name}.")
    threads = int(spark.conf.get("spark.task.cpus", "1"))
    loader = partial(load_scorer, qualify_path(spark, folder), input_limit, threads)
    return BatchModel(loader, batch_size)


def load_scorer(folder: str, input_limit: int, threads: int = 1) -> Scorer:
    """Load the tokenizer and ONNX model and return a scorer that uses a GPU if available."""
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(_read(f"{folder}/{TOKENIZER_FILE}"))
    tokenizer.enable_truncation(input_limit)
    tokenizer.enable_padding(**{**(tokenizer.padding or {}), "length": None})

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = threads
    providers = [
        name for name in _PROVIDERS if name in onnxruntime.get_available_providers()
    ]
    session = onnxruntime.InferenceSession(
        _read(f"{folder}/{NETWORK_FILE}"), options, providers
    )
    input_fields = {node.name: _INPUTS[node.name] for node in session.get_inputs()}

    def score(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = tokenizer.encode_batch(texts)
        inputs = {
            name: np.array(
                [getattr(encoding, field) for encoding in encodings], dtype=np.int64
            )
            for name, field in input_fields.items()
        }
        logits = session.run(None, inputs)[0].astype(np.float64)
        if logits.shape != (len(texts), len(STARS)):
            raise ValueError(
                f"Expected five logits per text, got the shape {logits.shape}."
            )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits.argmax(axis=1) + 1, 1 / exp_logits.sum(axis=1)

    return score


def _read(path: str) -> bytes:
    with open_file(path) as stream:
        return stream.read()
