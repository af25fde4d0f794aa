"""Unicode character classes, defined explicitly because Java's ``\\s`` and ``\\w`` match ASCII only."""

# Regex character class contents; wrap them in square brackets to use.
SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
WORD = r"\p{L}\p{N}_"

# Every character in SPACE as a literal string. U+3000 is the highest code point.
SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Fast-path pattern: matches most texts, but none containing whitespace other than a plain space.
SIMPLE_SPACING_PATTERN = r"\A[ -~]*+[ \p{L}]*+\z"
