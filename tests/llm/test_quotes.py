"""Replies traced to the messages that they quote, against a brute-force version. All messages are made up."""

import random
import time

from tests.llm.test_corpus import answers
from tickflow.llm import quotes


def test_whole_passages_decide_between_messages_with_common_lines(spark):
    first, second = "Hi all,\nthe door is open.\nBest, Anna", "Hi all,\nthe door is shut.\nBest, Anna"
    quote = lambda text: "\n".join(f"> {line}" for line in text.split("\n"))
    rows = [(0, first), (1, "Fine."), (2, second), (3, quote(second) + "\nThanks."), (4, quote(first) + "\nThanks.")]
    # parts of a message: the line that only it has decides
    rows += [(5, "> Hi all,\n> the door is open.\nReally?"), (6, "> the door is shut.\n> Best, Anna\nReally?"), (7, "> Fine.\nYes.")]
    assert answers(spark, rows) == {0: None, 1: 0, 2: 1, 3: 2, 4: 0, 5: 0, 6: 2, 7: 1}


def brute_force(rows):
    found, own = {}, {}
    for turn, parts in rows:
        levels = {}
        for level, line in parts:
            levels.setdefault(level, []).append(line)
        found[turn] = turn - 1 if turn - 1 in own else None
        for level in sorted(level for level in levels if level):
            whole = [t for t, lines in own.items() if lines == levels[level]]
            votes = {}
            for line in levels[level]:
                # every message of the conversation that has the line makes it less telling
                writers = [t for t, lines in rows if (0, line) in lines]
                if earlier := [t for t in writers if t < turn]:
                    votes[max(earlier)] = votes.get(max(earlier), 0) + 1_000_000 // len(writers)
            if whole or votes:
                found[turn] = max(whole) if whole else max(votes, key=lambda t: (votes[t], t))
                break
        own[turn] = levels.get(0, [])
    return found


def test_random_threads_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(quotes, "TURNS", 4)
    draw = random.Random(8)
    for _ in range(3):
        rows = []
        for turn in range(40):
            parts = []
            for level in (2, 1):
                if rows and draw.random() < 0.6:
                    source = [line for at, line in draw.choice(rows)[1] if at == 0]
                    begin = draw.randrange(len(source)) if draw.random() < 0.5 else 0
                    parts += [(level, line) for line in source[begin:]]
            rows.append((turn, parts + [(0, f"line {draw.randrange(12)}") for _ in range(draw.randint(1, 3))]))
        texts = [(turn, "\n".join("> " * level + line for level, line in parts)) for turn, parts in rows]
        assert answers(spark, texts) == brute_force(rows)


def test_long_messages_take_time_in_proportion(spark):
    took = []
    for lines in (2000, 32000):
        start = time.perf_counter()
        text = "\n".join(f"number {i}" for i in range(lines))
        assert answers(spark, [(0, text), (1, "No."), (2, "> " + text.replace("\n", "\n> "))]) == {0: None, 1: 0, 2: 0}
        took.append(time.perf_counter() - start)
    assert took[1] < 8 * took[0] + 20
