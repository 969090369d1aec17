"""Word lists used for feature extraction in :mod:`.secret_scan`."""

# Documented credential prefixes of well-known issuers.
ISSUER_PREFIXES = tuple(
    "-----BEGIN AIza AKIA ASIA eyJ gho_ ghp_ ghs_ ghu_ github_pat_ glpat- hf_ npm_ pypi- rk_live_ "
    "shpat_ sk- sk_live_ sk_test_ xoxb- xoxp-".split()
)

# Keywords that indicate a credential, and keywords that indicate a likely false positive.
SECRET_NAMES = tuple(
    "accesskey apikey auth authorization bearer contraseña credential credentials kennwort key "
    "pass passe passphrase passwd password passwort privatekey pwd secret secretkey token".split()
)
HARMLESS_NAMES = tuple(
    "build checksum commit digest etag hash id integrity md5 name order revision serial sha1 "
    "sha256 trace uuid version".split()
)

# Path substrings that identify sample files and config files.
SAMPLE_PATHS = tuple(
    "demo docs/ example fixture mock readme sample test tutorial".split()
)
CONFIG_PATHS = tuple(
    ".env .ini .properties .toml .yaml .yml config deploy settings".split()
)

# Common words in prose, code and placeholders.
DICTIONARY = tuple("""
    access account admin and api app application auth base buffer cache change client cloud code
    config connection content context create data database default delete dummy enter env environ
    error event example factory fake false field file for from get goes group handler header here
    home host image index input insert item key length list load local login manager message model
    name network none not null number object option order output page pass password path placeholder
    private process product project public read redacted replace request required resource response
    result sample secret secure server service session set setting source state store stream string
    system table test text the this time todo token true type undefined update user value version
    view with word write your
    """.split())
