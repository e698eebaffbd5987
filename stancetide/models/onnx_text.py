"""Loader for an exported three-class transformer (ONNX Runtime + tokenizers).

Export the pretrained multilingual political-sentiment model to a folder with
``model.onnx`` and ``tokenizer.json``; the loader runs on each executor once
per Python worker and scores batches of texts.  Its labels are Negative,
Neutral and Positive in that order.  Tokens beyond ``max_tokens`` are cut, so
one very long post cannot fail a job.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

import numpy as np

from stancetide.operators.classify import TextModel


def _load(model_dir: str, max_tokens: int, threads: int) -> Callable[[np.ndarray], np.ndarray]:
    import onnxruntime as ort
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(os.path.join(model_dir, "tokenizer.json"))
    tok.enable_truncation(max_length=max_tokens)
    tok.enable_padding()
    opts = ort.SessionOptions()
    opts.intra_op_num_threads = threads
    session = ort.InferenceSession(os.path.join(model_dir, "model.onnx"), opts, providers=["CPUExecutionProvider"])
    wanted = {i.name for i in session.get_inputs()}

    def predict(texts: np.ndarray) -> np.ndarray:
        enc = tok.encode_batch([str(t) for t in texts])
        feeds = {
            "input_ids": np.array([e.ids for e in enc], dtype=np.int64),
            "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64),
        }
        if "token_type_ids" in wanted:
            feeds["token_type_ids"] = np.array([e.type_ids for e in enc], dtype=np.int64)
        logits = session.run(None, {k: v for k, v in feeds.items() if k in wanted})[0]
        return logits.astype(np.float32)

    return predict


def onnx_text_model(model_dir: str, *, max_tokens: int = 512, threads: int = 1, batch_size: int = 64) -> TextModel:
    """A :class:`TextModel` backed by an exported transformer in ``model_dir``
    (a folder every executor can read)."""
    return TextModel(
        load=functools.partial(_load, model_dir, max_tokens, threads),
        batch_size=batch_size,
        preprocess=True,
    )
