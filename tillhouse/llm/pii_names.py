"""Common personal names by script and gender, used for detection and surrogate generation."""

import unicodedata
from dataclasses import dataclass

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# English, German, French and Spanish titles, keyed by the gender they imply.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Mme Madame Mlle Sra Srta Señora".split(),
    MALE: "Mr Sir Herr Monsieur Sr Señor".split(),
    UNKNOWN: "Dr Prof Mx".split(),
}


@dataclass(frozen=True)
class Script:
    """A script's lowercase, space-separated names, plus letters and endings for synthetic names.

    Gender-neutral names are listed under `UNKNOWN`. Where family names are gendered, the ending
    determines the gender.
    """

    consonants: str
    vowels: str
    given: dict[str, str]
    family: dict[str, str]
    given_endings: dict[str, str]
    family_endings: dict[str, str]


SCRIPTS = {
    "LATIN": Script(
        consonants="bdfgklmnprstv",
        vowels="aeiou",
        given={
            FEMALE: "alice anna barbara camille carmen charlotte claire claudia elena elizabeth "
            "emily emma fatima greta hannah isabel jane jennifer julia katharina laura linda lucia "
            "margaret maria marie mary monika olivia patricia priya sarah sofia sophie susan "
            "ursula",
            MALE: "ahmed alejandro andrew antoine carlos charles daniel david diego edward felix "
            "george hans henry jacques james javier john joseph juan klaus lukas matthew michael "
            "miguel oliver pablo paul peter pierre richard robert stefan thomas william wolfgang",
            UNKNOWN: "alex avery casey dominique jamie kim morgan quinn riley robin sam sasha",
        },
        family={
            UNKNOWN: "anderson becker bernard brown clark davis dubois durand fernandez fischer "
            "garcia gonzalez harris hoffmann johnson jones lefebvre lopez martinez meyer miller "
            "moreau rodriguez sanchez schmidt schneider smith taylor wagner weber williams wilson"
        },
        given_endings={FEMALE: "la na ria", MALE: "ro nus mon", UNKNOWN: "ley ren"},
        family_endings={UNKNOWN: "son ner rez ton"},
    ),
    "CYRILLIC": Script(
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        given={
            FEMALE: "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия",
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
            UNKNOWN: "валя женя саша слава",
        },
        family={
            FEMALE: "волкова иванова козлова кузнецова морозова петрова смирнова соколова",
            MALE: "волков иванов козлов кузнецов морозов петров смирнов соколов",
            UNKNOWN: "бондаренко коваленко кравченко ткаченко шевченко",
        },
        given_endings={FEMALE: "на ла рия", MALE: "мир слав лий", UNKNOWN: "ша ня"},
        family_endings={
            FEMALE: "ова ева ина ская",
            MALE: "ов ев ин ский",
            UNKNOWN: "енко",
        },
    ),
    "GREEK": Script(
        consonants="βγδζκλμνπρτ",
        vowels="αειο",
        given={
            FEMALE: "αγγελική βασιλική γεωργία δήμητρα ελένη κατερίνα μαρία σοφία",
            MALE: "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
        },
        family={
            FEMALE: "βλάχου καραγιάννη μακρή παπαδάκη παπαδοπούλου",
            MALE: "βλάχος καραγιάννης μακρής παπαδάκης παπαδόπουλος",
        },
        given_endings={FEMALE: "νία λική", MALE: "νος λης", UNKNOWN: "λι"},
        family_endings={FEMALE: "ου η ή", MALE: "ος ης ής", UNKNOWN: "ογλί"},
    ),
}

TITLE_TO_GENDER = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
GIVEN_NAME_TO_GENDER = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given.items()
    for name in names.split()
}


def detect_script(word: str) -> Script | None:
    """Return the script of a word's first character, or None if it is not in `SCRIPTS`."""
    return SCRIPTS.get(unicodedata.name(word[0], "").partition(" ")[0])


def infer_gender_from_family_name(name: str) -> str:
    script = detect_script(name)
    endings = script.family_endings if script else {}
    return next(
        (g for g, ends in endings.items() if name.endswith(tuple(ends.split()))),
        UNKNOWN,
    )
