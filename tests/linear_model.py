"""A fixed linear model with a loader, for checking the generic model path."""

import numpy as np

WEIGHTS = np.array([0.5, -0.25, 1.0, 0.0, 0.75, -0.5, 0.25, -1.0])
BIAS = 0.1


def load():
    def predict(features: np.ndarray) -> np.ndarray:
        x = np.asarray(features, dtype=np.float64).reshape(-1, 8)
        return (x @ WEIGHTS + BIAS > 0).astype(np.float64)

    return predict
