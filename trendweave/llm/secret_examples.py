"""Made-up findings that show the secret forest what keys and their look-alikes are like.

All keys, passwords and names are invented.  Look-alikes have the form of a key
but no credential's name: commit ids, checksums, UUIDs, dated slugs, paths and
identifiers; or they follow such a name without being its value: prose,
placeholders, calls and settings.
"""

from __future__ import annotations

import random
import string
import uuid

import pyarrow as pa

WORDS = """quarterly report overview season summary customer garden winter market history release notes payment engine
    travel budget picture library weather station update village science project morning kitchen planet shipping
    invoice gallery account training network storage backup meeting minutes research journal football recipe holiday""".split()
CREDENTIALS = ["token", "secret", "api_key", "apiKey", "API_TOKEN", "access_key", "client_secret", "auth", "private_key", "DB_PASSWORD", "password",
               "passwd", "SECRET_KEY", "credential"]
PLAIN_NAMES = ["commit", "revision", "id", "sha256", "checksum", "version", "name", "file", "build", "etag", "digest", "parent", "trace_id"]


def examples(seed: int, count: int) -> pa.Table:
    """``doc_id, text, label``: ``count`` texts with a secret (1) or a look-alike (0) in each."""
    r = random.Random(seed)
    # Only some words also occur in the prose, as in real texts.
    prose, names = WORDS[::2], WORDS
    hexes = lambda n: "".join(r.choices("0123456789abcdef", k=n))
    mixed = lambda n, more="": "".join(r.choices(string.ascii_letters + string.digits + more, k=n))
    some = lambda low, high, words=names: [r.choice(words) for _ in range(r.randint(low, high))]
    date = lambda: r.choice([f"{r.randint(1990, 2030)}", f"{r.randint(1990, 2030)}-{r.randint(1, 12):02}-{r.randint(1, 28):02}", f"v{r.randint(1, 30)}"])

    def slug(sign: str) -> str:
        parts = some(2, 5)
        parts.insert(r.randint(0, len(parts)), date())
        return sign.join(parts)

    look_alikes = [
        lambda: hexes(r.choice([16, 32, 40, 40, 64])), lambda: str(uuid.UUID(int=r.getrandbits(128))), lambda: slug("-"), lambda: slug("_"),
        lambda: slug("/"), lambda: "/".join([*some(1, 3), slug("-")]), lambda: "".join(w.title() for w in some(2, 4)) + date(),
        lambda: "".join(r.choices(string.digits, k=r.randint(16, 22)))]
    keys = [lambda: hexes(r.choice([24, 32, 40, 40, 64])), lambda: mixed(r.randint(20, 48)), lambda: mixed(r.randint(30, 60), "+/"),
            lambda: str(uuid.UUID(int=r.getrandbits(128))), lambda: "".join(r.choices(string.ascii_lowercase, k=r.randint(20, 32)))]
    passwords = [lambda: mixed(r.randint(8, 18), "!@#$%&*?"), lambda: r.choice(names) + str(r.randint(1, 9999)) + r.choice(["", "!", r.choice(names)])]
    no_values = [lambda: r.choice(prose), lambda: r.choice(["None", "null", "true", "false", "required", "****"]), lambda: "${" + r.choice(names).upper() + "}",
                 lambda: f"get_{r.choice(names)}({r.choice(names)})", lambda: f"{r.choice(names)}.{r.choice(names)}", lambda: str(r.randint(1, 99999))]

    def assigned(name: str, value: str, quoted: bool) -> str:
        quote = r.choice("\"\"'") if quoted else ""
        return name + r.choice([" = ", "=", ": ", '": ' if quoted else "="]) + quote + value + quote

    def secret() -> str:
        kind = r.random()
        if kind < 0.2:  # Keys of mixed letters and digits are told by their form, even in prose.
            return r.choice(["", "", "sk-", "ghp_", "AKIA"]) + mixed(r.randint(24, 48)) + str(r.randint(0, 9))
        if kind < 0.3:
            return r.choice(["token ", "secret ", "api key is "]) + hexes(40)
        name = r.choice(CREDENTIALS)
        return assigned(name, r.choice(keys + passwords * 2 if "pass" in name.lower() else keys)(), r.random() < 0.6)

    def look_alike() -> str:
        kind = r.random()
        if kind < 0.45:
            return r.choice(look_alikes)()
        if kind < 0.55:
            return r.choice(PLAIN_NAMES) + " " + r.choice(look_alikes)()
        if kind < 0.75:
            return assigned(r.choice(PLAIN_NAMES), r.choice(look_alikes)(), r.random() < 0.5)
        return assigned(r.choice(CREDENTIALS), r.choice(no_values)(), False)

    labels = [i % 2 for i in range(count)]
    texts = [" ".join([*some(3, 9, prose), secret() if label else look_alike(), *some(3, 9, prose)]) for label in labels]
    return pa.table({"doc_id": pa.array(range(count), pa.int64()), "text": texts, "label": pa.array(labels, pa.float64())})
