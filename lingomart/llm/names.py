"""Common personal names and titles, for detecting names in text and generating synthetic ones."""

from dataclasses import dataclass

FEMALE, MALE = "female", "male"

# Honorifics, keyed by the gender they indicate. The trailing full stop is optional.
TITLES = {
    FEMALE: "Mrs. Ms. Miss Frau Madame Mme. Señora Sra. Госпожа госпожа Κυρία κυρία".split(),
    MALE: "Mr. Sir Herr Monsieur Señor Sr. Господин господин Κύριος κύριος".split(),
    None: "Mx. Dr. Prof.".split(),
}


@dataclass(frozen=True)
class ScriptNames:
    """Names in one script, plus components for generating more. Lists are space-separated."""

    given_names: dict[str, str]
    given_endings: dict[str | None, str]
    surname_stems: str
    surname_endings: dict[str, str]
    consonants: str
    vowels: str


SCRIPTS = {
    "LATIN": ScriptNames(
        given_names={
            FEMALE: "Alice Barbara Camille Carmen Claudia Elizabeth Emily Emma Isabel Jennifer "
            "Julia Laura Linda Lucia Margaret Maria Marie Mary Monika Olivia Sarah Sophie Susan",
            MALE: "Andrew Carlos Daniel David George Hans Jacques James Javier John Joseph Juan "
            "Klaus Luis Michael Miguel Paul Peter Pierre Richard Robert Thomas William",
        },
        given_endings={
            FEMALE: "na lia ssa tte",
            MALE: "ld rt mund nio",
            None: "n ry ley",
        },
        surname_stems="Baker Becker Brown Dubois Fischer Garcia Jones Lambert Lopez Miller Moreau "
        "Navarro Romero Schmidt Taylor Wagner Walker Wilson",
        surname_endings={FEMALE: "", MALE: ""},
        consonants="bdfgklmnprstv",
        vowels="aeiou",
    ),
    "CYRILLIC": ScriptNames(
        given_names={
            FEMALE: "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        },
        given_endings={FEMALE: "на лия слава", MALE: "н лий слав", None: "ша ня"},
        surname_stems="Волк Иван Козл Кузнец Мороз Новик Петр Поп Смирн Сокол",
        surname_endings={FEMALE: "ова", MALE: "ов"},
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
    ),
    "GREEK": ScriptNames(
        given_names={
            FEMALE: "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
            MALE: "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος",
        },
        given_endings={FEMALE: "νία λίκη", MALE: "νίος λάος", None: "νί"},
        surname_stems="Αντων Γεωργ Δημητρ Νικολ Παπαδ Σταυρ",
        surname_endings={FEMALE: "οπούλου", MALE: "όπουλος"},
        consonants="βγδκλμνπρστ",
        vowels="αειο",
    ),
}

# Suffixes that mark a Russian or Greek surname as feminine.
FEMININE_SURNAME_ENDINGS = ("а", "я", "ου", "η", "ή")

GIVEN_NAMES = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names.split()
}
