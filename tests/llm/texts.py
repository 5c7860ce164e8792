"""Made-up documents for the text operators: copies, near copies, odd and missing values."""

import random


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """(doc_id, text, source, h1) rows; the last column only has a name that could clash."""
    rng = random.Random(seed)
    words = ["ash", "élan", "stone", "river", "oak,", "wind", "salt\t", "x<y", "日本", "a▁b", "end."]
    passage = " ".join(rng.choice(words) + str(i) for i in range(40))
    lines = [" ".join(rng.choice(words) for _ in range(9)) for _ in range(6)]
    rows = []
    for i in range(n):
        text = "\n".join(" ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(rng.randrange(1, 30)))
                         for _ in range(rng.randrange(1, 8)))
        if i % 4 == 0:
            text = text[:20] + " " + passage + " " + text[20:]
        if i % 5 == 0:
            text += "\n" + "\n".join(lines)
        rows.append((i, text, f"s{i % 3}", 0))
    changed = rows[8][1].split(" ")
    changed[3] = "other"
    rows += [(n, rows[7][1], "s0", 0), (n + 1, " ".join(changed), "s1", 0), (n + 2, "", "s2", 0), (n + 3, None, None, 0),
             (n + 4, "one", "s0", 0), (n + 5, "one", "s0", 0), (n + 6, "ab " * 400, "s1", 0), (n + 7, "z" * 3000, "s1", 0),
             (n + 8, " \n\n \x0b", "s2", 0), (None, rows[3][1], "s2", 0), (None, "no id", "s2", 0)]
    return rows + [rows[5]]


SCHEMA = "doc_id bigint, text string, source string, h1 int"
