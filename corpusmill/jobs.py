"""Registry of built-in jobs, keyed by name."""

from corpusmill.plans import (
    active_learning,
    cleaning,
    collection,
    end_to_end,
    evaluation,
    exploration,
    features,
    labeling,
    quality,
    review,
    splitting,
    training,
)
from corpusmill.streaming import corpus, labels

_MODULES = (
    end_to_end,
    collection,
    exploration,
    quality,
    cleaning,
    labeling,
    review,
    splitting,
    features,
    training,
    evaluation,
    active_learning,
    corpus,
    labels,
)

JOBS = {name: getattr(module, name) for module in _MODULES for name in module.__all__}
