"""Made-up texts for the tests."""

# Invented prose for the tests: enough distinct words that passages repeat only where a test repeats them.
WORDS = [f"{a}{b}{c}" for a in ("ba", "ke", "lo", "mi", "tu") for b in ("r", "s", "nd") for c in ("a", "en", "ing", "o")]


def prose(seed, n):
    """``n`` words of made-up text, always the same for a seed."""
    words, state = [], seed * 7919 + 17
    for _ in range(n):
        state = (state * 1103515245 + 12345) % (1 << 31)
        words.append(WORDS[(state >> 8) % len(WORDS)])
    return " ".join(words)
