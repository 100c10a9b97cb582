"""Reference TF-IDF and logistic regression on dense arrays, solved by Newton's method."""

import re
from collections import Counter

import numpy as np


def extract_terms(text):
    tokens = re.findall(r"\w\w+", text.lower())
    return tokens + [f"{first} {second}" for first, second in zip(tokens, tokens[1:])]


def _softmax(scores):
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _conjugate_gradients(matvec, rhs):
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := np.vdot(residual, residual)) > 1e-4 * np.vdot(rhs, rhs):
        product = matvec(direction)
        step = residual_norm_sq / np.vdot(direction, product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual + np.vdot(residual, residual) / residual_norm_sq * direction
        )
    return solution


class ExactModel:
    """Logistic regression minimizing total weighted log loss plus half the squared L2 norm."""

    def __init__(self, texts, labels, vocabulary_size=15_000, balanced=False):
        term_counts = Counter(term for text in texts for term in extract_terms(text))
        doc_freqs = Counter(term for text in texts for term in set(extract_terms(text)))
        ranked_terms = sorted(term_counts, key=lambda term: (-term_counts[term], term))
        self.terms = ranked_terms[:vocabulary_size]
        self.idf = (
            np.log(
                (1 + len(texts)) / (1 + np.array([doc_freqs[t] for t in self.terms]))
            )
            + 1
        )
        self.classes = sorted(set(labels))

        targets = np.eye(len(self.classes))[
            [self.classes.index(label) for label in labels]
        ]
        sample_weights = (
            targets @ (targets.mean() * len(labels) / targets.sum(axis=0))
            if balanced
            else 1
        )
        self.coefficients = self._solve(
            self._features(texts), targets, np.reshape(sample_weights, (-1, 1))
        )

    def _features(self, texts):
        """Return L2-normalized TF-IDF rows with a trailing column of ones for the intercept."""
        term_index = {term: i for i, term in enumerate(self.terms)}
        matrix = np.zeros((len(texts), len(self.terms) + 1))
        for row, text in zip(matrix, texts):
            for term in filter(term_index.__contains__, extract_terms(text)):
                row[term_index[term]] += self.idf[term_index[term]]
            row /= np.linalg.norm(row) or 1
        matrix[:, -1] = 1
        return matrix

    def _solve(self, features, targets, sample_weights):
        penalty = np.append(np.ones(len(self.terms)), 0)[:, None]
        trainable_mask = np.array([0, 1]) if len(self.classes) == 2 else 1
        coefficients = np.zeros((features.shape[1], len(self.classes)))
        while True:
            p = _softmax(features @ coefficients)
            gradient = trainable_mask * (
                features.T @ (sample_weights * (p - targets)) + penalty * coefficients
            )
            if np.abs(gradient).max() < 1e-7:
                return coefficients

            def apply_hessian(direction, p=p):
                logit_delta = features @ direction
                weighted_prob_delta = (
                    sample_weights
                    * p
                    * (logit_delta - (p * logit_delta).sum(axis=1, keepdims=True))
                )
                return trainable_mask * (
                    features.T @ weighted_prob_delta + penalty * direction
                )

            coefficients = coefficients - _conjugate_gradients(apply_hessian, gradient)

    def probabilities(self, texts):
        return _softmax(self._features(texts) @ self.coefficients)

    def predict(self, texts):
        return [self.classes[i] for i in self.probabilities(texts).argmax(axis=1)]

    def entropies(self, texts):
        p = self.probabilities(texts)
        return -(p * np.log(p + 1e-10)).sum(axis=1)


def hinge_loss_lower_bound(features, signs):
    """Return a lower bound on total hinge loss plus half the squared L2 norm of the weights.

    Solves the SVM dual by sequential minimal optimization (SMO) on the maximal violating pair.
    """
    gram = features @ features.T
    duals = np.zeros(len(signs))
    gradient = signs.astype(float)
    lower = np.minimum(signs, 0)
    upper = np.maximum(signs, 0)
    while True:
        i = np.where(duals < upper, gradient, -np.inf).argmax()
        j = np.where(duals > lower, gradient, np.inf).argmin()
        if (violation := gradient[i] - gradient[j]) < 1e-4:
            return duals @ signs - duals @ gram @ duals / 2
        curvature = max(gram[i, i] + gram[j, j] - 2 * gram[i, j], 1e-12)
        step = min(violation / curvature, upper[i] - duals[i], duals[j] - lower[j])
        duals[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])


def macro_f1(y_true, y_pred):
    true_positives = Counter(
        label for label, prediction in zip(y_true, y_pred) if label == prediction
    )
    label_counts = Counter(y_true) + Counter(y_pred)
    return np.mean([2 * true_positives[label] / n for label, n in label_counts.items()])
