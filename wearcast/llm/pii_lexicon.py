"""Word lists used by the PII labelers. All entries are lowercase."""


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = _word_set("""
    alejandro alice amanda ana andrea andreas andrew anna anne anthony antonio barbara brian camille carlos carmen
    catherine charles christopher claire daniel david diego elena elizabeth emily emma eric francisco frank george
    hannah hans helen isabel jacques james jane javier jean jennifer jessica john jorge josé joseph juan julia jürgen
    karen karl kevin klaus laura linda lisa louis lucía luis lukas manuel margaret maria maría marie mark mary matthew
    michael michel miguel monika nancy nathalie nicolas olivia pablo patricia paul pedro peter philippe pierre richard
    robert sabine sandra sarah sofía sophie stefan steven susan thomas ursula william wolfgang
""")
SURNAMES = _word_set("""
    adams allen anderson baker bauer becker bernard brown campbell carter chen clark davis díaz doe dubois dupont
    durand evans fernández fischer garcia garcía gómez gonzalez gonzález harris hernandez hernández hoffmann jackson
    johnson jones kim koch laurent lee lefebvre leroy lewis lopez lópez martin martinez martínez meyer miller mitchell
    moore moreau müller nelson nguyen patel perez pérez petit ramírez richter roberts robinson rodriguez rodríguez
    roux ruiz sánchez schmidt schneider schulz scott singh smith taylor thomas thompson torres wagner walker wang
    weber williams wilson wright
""")

# Words indicating that a capitalized word pair names a place or an organization.
NON_PERSON_WORDS = _word_set("""
    airport avenue bank city college company corporation county foundation general hospital hotel inc institute lake
    license ltd museum national park public river road school software station street united university
""")

# Role-based mailboxes that do not belong to an individual (RFC 2142 and common conventions).
ROLE_MAILBOXES = _word_set(
    "abuse admin contact help hostmaster info no-reply noreply postmaster sales support webmaster"
)

# Common top-level domains.
TOP_LEVEL_DOMAINS = _word_set(
    "at au be br ca ch cn co com de edu es eu fr gov in info io it jp mx net nl org ru uk us"
)

# Card number prefixes of the major payment networks.
CARD_PREFIXES = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)

# Common country calling codes.
CALLING_CODES = tuple(
    "+1 +31 +32 +33 +34 +39 +41 +43 +44 +49 +52 +55 +61 +7 +81 +86 +91".split()
)

# Common IBAN country codes.
IBAN_COUNTRIES = _word_set("at be ch de dk es fi fr gb ie it lu nl no pl pt se")

# Documented prefixes of API keys and access tokens.
SECRET_PREFIXES = (
    "aiza",
    "akia",
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Prefixes of IP addresses that do not identify a person: unspecified, loopback, link-local and subnet masks.
IMPERSONAL_IP_PREFIXES = ("0.", "127.", "169.254.", "255.", "fe80:")

# Context keywords that typically precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": _word_set("contact correo courriel email mail mailto write"),
    "ip": _word_set("client host ip login server"),
    "card": _word_set(
        "amex card carte credit debit kreditkarte mastercard tarjeta visa"
    ),
    "phone": _word_set(
        "call cell fax mobile phone tel telefon teléfono téléphone whatsapp"
    ),
    "ssn": _word_set("security social ssn"),
    "iban": _word_set("account compte cuenta iban konto transfer"),
    "secret": _word_set(
        "apikey auth authorization bearer key passwd password secret token"
    ),
    "name": _word_set(
        "author dear dr frau herr madame monsieur mr mrs ms name prof regards señor señora sincerely"
    ),
    "address": _word_set("address deliver lives living resides ship"),
}

# Context keywords that typically precede non-personal identifiers.
IMPERSONAL_KEYWORDS = _word_set("""
    build chapter checksum commit digest doi hash invoice isbn md order release revision section serial sha sku
    tracking uuid version
""")
