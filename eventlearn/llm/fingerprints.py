"""Document fingerprints: MinHash signatures that can be stored, compared, and matched with LSH banding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlearn.llm.duplicates import Duplicates, SignatureIndex
from eventlearn.llm.minhash import MinHash
from eventlearn.llm.ragged import matrix_to_binary
from eventlearn.llm.tasks import map_blocks


def fingerprint(text: Column | str, minhash: MinHash = MinHash()) -> Column:
    """Compute a fixed-size binary MinHash signature over the full text.

    The signature depends only on the set of shingles, so it ignores spacing and ASCII case. Null, empty and blank texts
    have the same fingerprint.
    """
    return map_blocks(
        text,
        lambda texts: matrix_to_binary(minhash.sign(minhash.sets(texts))),
        "binary",
    )


def fingerprint_similarity(
    left: Column | str, right: Column | str, minhash: MinHash = MinHash()
) -> Column:
    """Estimate Jaccard similarity as the fraction of positions at which two fingerprints match.

    Two texts without words count as identical. A null fingerprint matches nothing.
    """
    width = minhash.symbol_type.itemsize
    positions = F.sequence(F.lit(1), F.lit(minhash.permutations * width), F.lit(width))
    matches = F.filter(
        positions,
        lambda pos: F.substring(left, pos, width) == F.substring(right, pos, width),
    )
    return F.size(matches) / minhash.permutations


def match_fingerprints(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    similarity: float = 0.8,
    band_rows: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_documents: int = 1000,
) -> Duplicates:
    """Link documents that share an LSH band and have an exact Jaccard similarity of at least ``similarity``.

    With ``n`` bands, a pair with similarity ``s`` is missed with probability ``(1 - s ** band_rows) ** n``, by default
    0.00005 at the threshold. See ``Duplicates`` for the handling of empty texts and duplicate or null ids.
    """
    if not 1 <= band_rows <= minhash.permutations:
        raise ValueError(
            f"A band must have 1 to {minhash.permutations} rows, not {band_rows}"
        )
    bands = [
        range(end - band_rows, end)
        for end in range(band_rows, minhash.permutations + 1, band_rows)
    ]
    index = SignatureIndex(
        minhash, bands, minhash.radius(similarity, miss_rate=1e-6), similarity
    )
    return Duplicates(docs, index, id_col, text_col, block_documents)
