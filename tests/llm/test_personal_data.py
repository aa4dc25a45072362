"""What the trained layer adds to the exact patterns, on formats and contexts that it has not seen."""

import random

from mercator.llm import personal_data

# Formats and contexts made up for this test; none is among the training or threshold examples.
PERSONAL = {
    "email": (["{w}{w}(at){w}.{w}.{t}", "{w}.{w} [at] {w}.{t}", "{w}#@{w} .{t}"], ["you get me at ", "Mail: "]),
    "ip": (["{o}[.]{o}.{o}[.]{o}", "{o} [.]{o} [.]{o} [.]{o}"], ["connection to server ", "address "]),
    "card": (["4###./####./####./####", "5###._####._####._####"], ["paid with Visa card ", "debit card no "]),
    "phone": (["0##/### ####", "(0##)-###-####"], ["fax ", "WhatsApp "]),
}
OTHER = {
    "email": ["## @ #.##"], "ip": ["{n} . {n} . {n} . {n}", "7##.3##.9##.4##"],
    "card": ["bad:4###.####/####.####", "{y}-{y} {y}-{y}"], "phone": ["{d}.{d}.{y}", "{y}.{y}.{y}"],
}


def test_added_spans_on_unseen_formats(spark):
    rng = random.Random(7)
    rows = []
    for forms, contexts in PERSONAL.values():
        rows += [(True, c, personal_data.made_up_value(f, rng)) for f in forms for c in contexts for _ in range(20)]
    for forms in OTHER.values():
        rows += [(False, c, personal_data.made_up_value(f, rng)) for f in forms for c in ("about ", "invoice ") for _ in range(20)]
    texts = [(i, f"Some words, {before}{value}, and more.") for i, (_, before, value) in enumerate(rows)]
    model = personal_data.train_span_model(personal_data.labelled_spans(spark))
    found = personal_data.find_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), *model)
    spans = {r.doc_id: r.spans for r in found.collect()}
    caught = wrong = 0
    missed = {}
    for i, (personal, before, value) in enumerate(rows):
        start = len("Some words, " + before)
        hit = any(s.start < start + len(value) and start < s.end for s in spans[i])
        caught += personal and hit
        wrong += hit and not personal
        if hit != personal:
            missed[before, value] = spans[i]
    recall, precision = caught / sum(p for p, _, _ in rows), caught / max(caught + wrong, 1)
    print("recall", recall, "precision", precision, "thresholds", model[1])
    assert recall >= 0.8 and precision >= 0.9, list(missed.items())[::12]
