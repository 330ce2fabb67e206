import random

from tripmart.llm.suffix_array import suffix_array


def test_order_equals_sorted_suffixes():
    rng = random.Random(5)
    for _ in range(3000):
        text = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(16))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
