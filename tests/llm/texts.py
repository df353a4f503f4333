"""Texts made up for the tests, odd ones included, and their words."""

import re

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_chars long, hi string, node long, component string, key int"


def words(text, lower=False):
    found = WORD.findall(text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found] if lower else found


def made_up_texts():
    draw = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(draw.choice(vocabulary, n)) for n in (3, 6, 9, 12, 40, 80, 200, 200, 5000)]
    texts = list(base)
    for text in base:
        for changes in (1, 3, 8, 20):
            changed = text.split()
            for at in draw.integers(0, len(changed), changes):
                changed[at] = str(draw.choice(vocabulary))
            texts.append(" ".join(changed))
    # A crowd of copies with a few changes each, of which some pairs are similar and others not.
    for _ in range(150):
        changed = base[5].split()
        for at in draw.integers(0, len(changed), 2):
            changed[at] = str(draw.choice(vocabulary))
        texts.append(" ".join(changed))
    shared = "A line that stands in many texts, word for word.  "
    texts += [f"{shared}\n{a}\n  {shared.upper()}\t\n" for a in base[:4]]
    return [*texts, base[0], base[4], base[4].upper(), None, "", " \n\t ", "x", "\x1c odd space   é" * 30]
