"""Temperature scaling (Guo et al., "On Calibration of Modern Neural Networks", 2017)."""

import numpy as np

# Every Nth document in the labelled sample is held out from training for calibration.
CALIBRATE_EVERY = 5


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximises the likelihood of `labels`, or 1 if there are none.

    As in Platt scaling, targets are smoothed to allow for one unseen error, so a small sample with
    no misclassifications does not cause overconfidence.
    """
    if len(labels) == 0:
        return 1.0
    epsilon = 2 / (len(labels) + 2)
    target = (1 - epsilon) * logits[
        np.arange(len(labels)), labels
    ].mean() + epsilon * logits.mean()
    # The loss is convex in 1 / temperature and minimal where the expected logit equals the target.
    low, high = 0.05, 20.0
    for _ in range(40):
        mid = (low * high) ** 0.5
        expected = (softmax(logits / mid) * logits).sum(axis=1).mean()
        low, high = (mid, high) if expected > target else (low, mid)
    return high
