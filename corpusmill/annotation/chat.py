"""Language model client and retry helpers."""

from __future__ import annotations

import json
import logging
import os
import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

# Takes a prompt and returns the model's reply. Must be picklable because it runs on executors.
LanguageModel = Callable[[str], str]


@dataclass(frozen=True)
class ChatEndpoint:
    """A :data:`LanguageModel` backed by an HTTP chat completions endpoint.

    The API key is read from the environment variable named by ``key_variable`` in the calling
    process, so it never appears in a query plan or a stored file.
    """

    url: str
    model: str
    key_variable: str = "CORPUSMILL_API_KEY"
    max_tokens: int = 4096
    timeout_seconds: float = 120

    def __call__(self, prompt: str) -> str:
        headers = {"Content-Type": "application/json"}
        if api_key := os.environ.get(self.key_variable):
            headers["Authorization"] = f"Bearer {api_key}"
        payload = {
            "model": self.model,
            "max_tokens": self.max_tokens,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), headers
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"] or ""


def try_call_model(model: LanguageModel, prompt: str) -> str | None:
    """Return the model's reply, or None if the call fails for any reason."""
    try:
        return model(prompt)
    except Exception as error:
        logging.getLogger(__name__).warning(
            "The language model gave no reply: %r", error
        )
        return None


def call_with_retries(
    model: LanguageModel, prompt: str, max_attempts: int, retry_seconds: float = 0.0
) -> str | None:
    """Return the first non-blank reply, or None if all attempts fail.

    Retries use exponential backoff starting at ``retry_seconds``.
    """
    for attempt in range(max_attempts):
        if attempt:
            time.sleep(retry_seconds * 2 ** (attempt - 1))
        reply = try_call_model(model, prompt)
        if reply and not reply.isspace():
            return reply
    return None
