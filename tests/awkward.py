"""Small input tables covering edge cases. All data, including malformed records, is synthetic."""

import json
from datetime import UTC, datetime

# Ambiguous in the test session's time zone: 01:30 occurs twice that night as DST ends.
FETCHED_AT = datetime(2026, 11, 1, 9, 30, 0, 250, tzinfo=UTC)
LARGE_ID = 2**40

TEXTS = [
    None,
    "",
    " \t\n",
    "\u00a0\u3000",
    "ok",
    "A good film, and a great cast to go with it.",
    "A good film, and a great cast to go with it.",
    "a GOOD film,\tand a great\u00a0cast  to go with it. ",
    "A good film and a great cast to go with it",
    "<p>A good film, and a great cast to go with it.</p>",
    "Awful &amp; dull &amp;lt; &#8217; &#0039; &#x27; &AMP; &zork; &#38;amp; &l&#116;;",
    "&lt;br&gt;bad &#55357; &#1114112; &#99999999999999999999; &#128578; &#0; &#65279; &#36;1",
    "bell\x07and\x1ftab\tstay apart\x7f, as do \u200b and \u2028 lines",
    "Хороший ФИЛЬМ, but the ending was dull — «да»",
    "хороший фильм, but the ending was dull — «да»",
    "cafe\u0301 café CAFÉ straße 映画 🙂 snake_case x 42 a1",
    "1 < 2 but <" + "long " * 20 + "> is no tag, while <a\nhref=x> is one",
    "?!... --",
    "very very very long and lovely " * 400 + "&amp; bad at the very end",
    "exactly twenty chars",
    "nineteen characters",
]
LABELS = [
    "1",
    "0",
    None,
    "Positive",
    "FALSE",
    "pos",
    None,
    "",
    "1.0",
    " positive",
    "neutral",
]
SOURCES = ["hf:a", "rss:https://feed.example/a|b", None, "hf:a", "unknown"]
TIMES = [
    "2026-01-31T23:59:59.999999+00:00",
    "2026-02-01T01:00:00+03:00",
    None,
    "2026-03-01T00:00:00Z",
    "not a time",
    "2026-02-30T00:00:00+00:00",
    "2026-02-28T23:30:00",
]


def _get_cyclic(values, i):
    return values[i % len(values)]


def _make_answers_json(*pairs):
    return json.dumps(
        [{"label": label, "confidence": confidence} for label, confidence in pairs]
    )


def make_review_task(text, *choices, member="annotations"):
    annotations = [
        {"result": [{"type": "choices", "value": {"choices": [c]}}]} for c in choices
    ]
    return json.dumps({"data": {"text": text}, member: annotations})


def _make_probabilities(**by_label):
    return [{"label": label, "p": p} for label, p in by_label.items()]


def make_feature(name, dtype="string", class_names=None):
    return {"name": name, "dtype": dtype, "class_names": class_names}


def make_source_spec(source_id, source_type, **options):
    return (
        dict(source_id=source_id, source_type=source_type, locator=f"a/{source_id}")
        | options
    )


REPLIES = [
    _make_answers_json(("POS", 0.9), ("neg", 1.7), ("Mixed", -2)),
    '```json\n[{"label": "neg"}]\n```',
    'Sure: [{"label": "meh", "confidence": "0.4"}, {"confidence": 1}] done',
    "no list here",
    _make_answers_json(("neg", 0.8), ("neg", "high")),
    _make_answers_json(("neg", 0.2), ("pos ", 0.7), (7, 0.3), ("pos", None)),
    '{"results": ' + _make_answers_json(("neg", 0.9)) + "}",
    "```JSON\n" + _make_answers_json(("neutral", 0.75)) + "```",
    _make_answers_json(("neg", 0.9)) + " [sic]",
    _make_answers_json(("neg", None)),
    "[{'label': 'neg', 'confidence': 0.9}]",
    '["neg", "pos"]',
    "[]",
    None,
]

ADVISOR_REPLIES = [
    '{"model": "svm", "seed_size": 40}',
    'Take {"model": "forest", "seed_size": 7} today',
    '{"model": "nb", "seed_size": 40.0}',
    '{"model": "nb", "seed_size": "40"}',
    '{"model": "NB", "seed_size": 4e1}',
    '{"model": null, "seed_size": 99999999999999999999}',
    '{"model": "svm"} or {"model": "nb"}',
    "{'model': 'svm'}",
    "{}",
    "} none {",
    None,
]

API_BODIES = [
    '[{"a.b": " one ", "my label": 1.0}, {"a.b": " "}, {"a.b": 42, "my label": true}, {}]',
    '{"items": [], "results": 0, "data": [{"a.b": "two", "my label": null, "a": {"b": "no"}}]}',
    '{"items": null, "results": [{"a.b": "three", "my label": "1"}], "data": [{"a.b": "no"}]}',
    '{"items": "[{\\"a.b\\": \\"no\\"}]", "results": [{"a.b": "no"}]}',
    '{"results": 3, "data": [{"a.b": "no"}]}',
    '{"data": {"children": [{"a.b": "no"}]}}',
    '[{"a.b": "no"}, "end"]',
    '[{"a.b": "no"}, null]',
    '[{"a.b": "no"}] trailing',
    '"try later"',
    "{}",
    None,
]

HUB_RECORDS = [
    '{"text": " first ", "label": 1}',
    '{"text": "second", "label": 0}',
    '{"text": "third", "label": 0}',
    '{"text": "out of range", "label": 2}',
    '{"text": "negative id", "label": -1}',
    '{"text": "quoted id", "label": "1"}',
    '{"text": 12.5, "label": 1.0}',
    '{"text": "\\u00a0", "label": 1}',
    '{"text": null, "user.opinion": "dotted", "final verdict": false}',
    '{"text": "cut',
    '{"text": "extra"} {}',
    '["text"]',
    None,
]

TABLES = {
    "raw_texts": [
        (
            LARGE_ID + 3 * i // 2,
            text,
            _get_cyclic(LABELS, i),
            _get_cyclic(SOURCES, i),
            _get_cyclic(TIMES, i),
        )
        for i, text in enumerate(TEXTS + TEXTS[4:12])
    ][::-1]
    + [(7, None, None, "only nulls")],
    "documents": list(enumerate(TEXTS)),
    "labeled_texts": [
        (
            i,
            text,
            _get_cyclic(["pos", "neg", None, "neg", "POS"], i),
            _get_cyclic(SOURCES, i // 2),
            None,
            _get_cyclic(["pos", "pos", "neg", None, "neg", "mixed", "pos"], i),
            _get_cyclic([0.9, 0.7, None, 0.0, 0.85, 1.0, 0.69, 0.95], i),
        )
        for i, text in enumerate(TEXTS)
    ]
    + [
        (50, "all of one class", "pos", "uniform", None, "pos", 0.5),
        (51, "no pair", None, "bare"),
    ],
    "annotator_replies": [
        (i, LARGE_ID + 2 * i, 3, 1 + i % 4, reply, FETCHED_AT)
        for i, reply in enumerate(REPLIES)
    ]
    * 2
    + [(99, LARGE_ID, 10, 2, _make_answers_json(*[("neutral", 0.8)] * 10), FETCHED_AT)],
    "review_exports": [
        (review_id, task_id, task, FETCHED_AT)
        for review_id, (task_id, task) in enumerate(
            [
                (6, make_review_task(TEXTS[6], "pos", "neg")),
                (None, make_review_task(TEXTS[6], "mixed")),
                (4, make_review_task(TEXTS[7], "neutral", member="completions")),
                (7, make_review_task(None, "pos")),
                (999, make_review_task(None, "pos")),
                (8, make_review_task("edited in the tool", "pos")),
                (0, make_review_task(None, "neg")),
                (0, make_review_task("", "neutral")),
                (9, make_review_task(TEXTS[9])),
                (
                    9,
                    '{"annotations": null, '
                    + make_review_task(None, "neg", member="completions")[1:],
                ),
                (9, make_review_task(None, "neg")[:-2] + ', {"result": []}]}'),
                (9, make_review_task(None, "neg")[:-5]),
                (9, make_review_task(None, 5)),
                (9, "[]"),
                (9, None),
            ]
        )
    ]
    * 2,
    "model_scores": [
        (1, "a", "pos", _make_probabilities(pos=0.5, neg=0.5)),
        (1, "a", "pos", _make_probabilities(pos=0.5, neg=0.5)),
        (2, "a", "rare", _make_probabilities(neg=0.1, pos=0.9)),
        (3, "a", "pos", _make_probabilities(pos=1.0, neg=0.0)),
        (4, "a", "neg", None),
        (5, "a", None, _make_probabilities(pos=0.1, neg=0.2, mixed=0.7)),
        (6, "a", None, _make_probabilities(mixed=0.7, pos=0.1, neg=0.2)),
        (6, "a", None, _make_probabilities(mixed=0.7, pos=0.1, neg=0.2)),
        (7, "a", None, None),
        *(
            (i, "pool only", None, _make_probabilities(pos=i / 64, neg=1 - i / 64))
            for i in range(15, 45)
        ),
    ],
    "learning_histories": [
        *[(1, "random", 0, 20, 0.5, 0.4), (1, "random", 1, 40, 0.6, 0.5)] * 2,
        (1, "margin", 0, 20, 0.5, 0.4),
        (1, "margin", 1, 60, 0.7, 0.5),
        (1, "margin", 2, 60, 0.6, 0.45),
        (1, "entropy", 3, 80, 0.3, 0.2),
        (2, "margin", 0, 20, 0.5, 0.4),
        (2, "entropy", 0, 20, 0.5, 0.4),
    ],
    "advisor_replies": [
        (2 * i + j, 1, stage, 4 + 8 * (i % 2), 100, 305 + i % 2, reply)
        for i, reply in enumerate(ADVISOR_REPLIES)
        for j, stage in enumerate(["active_learning", "training"])
    ],
    "source_specs": [
        make_source_spec(
            1,
            "HF_Dataset",
            max_rows=3,
            features=[
                make_feature("text"),
                make_feature("label", "class_label", ["neg", "pos"]),
            ],
        ),
        make_source_spec(
            2,
            "hf_dataset",
            max_rows=0,
            features=[make_feature("label", "int64"), make_feature("text")],
        ),
        make_source_spec(
            3,
            "hf_dataset",
            text_field="user.opinion",
            label_field="final verdict",
            features=[make_feature("user.opinion"), make_feature("final verdict")],
        ),
        make_source_spec(4, "hf_dataset", max_rows=2, features=[make_feature("text")]),
        make_source_spec(
            5, "hf_dataset", label_field="absent", features=[make_feature("text")]
        ),
        make_source_spec(6, "hf_dataset"),
        make_source_spec(
            7, "hf_dataset", split_name="test", features=[make_feature("text")]
        ),
        make_source_spec(8, "API", text_field="a.b", label_field="my label"),
        make_source_spec(9, "api "),
        make_source_spec(10, None),
    ],
    "hub_rows": [
        (100 * source_id + i, source_id, "train", record, FETCHED_AT)
        for source_id in range(1, 8)
        for i, record in enumerate(HUB_RECORDS)
    ],
    "http_responses": [
        (i, 8, 200, body, FETCHED_AT) for i, body in enumerate(API_BODIES)
    ]
    * 2
    + [
        (50, 8, 404, API_BODIES[0], FETCHED_AT),
        (51, 8, None, API_BODIES[0], FETCHED_AT),
        (52, 9, 200, '[{"text": "no"}]', FETCHED_AT),
    ],
}
