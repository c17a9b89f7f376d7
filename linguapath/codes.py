"""Code sets used in the submitted data and their published labels."""

ENGLISH = "en"
UNKNOWN_LANGUAGE = "unknown"
UNKNOWN_REGION = "Unknown"
NATIONAL = "National"

# Language cohorts: people who prefer English, and people who prefer any other language.
ENG = "Eng"
NOT_ENG = "NotEng"

# Attendance codes. Each may be submitted with one leading zero.
ATTENDED = ("5", "05", "6", "06")
MISSED = ("3", "03", "7", "07")
PATIENT_CANCELLED = ("2", "02")
PROVIDER_CANCELLED = ("4", "04")
ATTENDANCE_CODES = ATTENDED + MISSED + PATIENT_CANCELLED + PROVIDER_CANCELLED

# Appointment types that include treatment. Each may be submitted with one leading zero or space.
TREATMENT_APPOINTMENTS = ("2", "02", " 2", "3", "03", " 3", "5", "05", " 5")

# Published label for each interpreter code.
INTERPRETER_LABELS = {
    "1": "Yes - Professional interpreter",
    "2": "Yes - Family member or friend",
    "3": "Yes - Another Person",
    "4": "No - Interpreter not required",
    "5": "No - Interpreter was required but did not attend",
    "X": "Not Known (Not Recorded)",
}
REPORTED_INTERPRETER_CODES = tuple(code for code in INTERPRETER_LABELS if code != "X")
PROFESSIONAL_INTERPRETER = "1"
INFORMAL_INTERPRETERS = ("2", "3")
INTERPRETER_ABSENT = "5"
INTERPRETER_PRESENT = (PROFESSIONAL_INTERPRETER, *INFORMAL_INTERPRETERS)
INTERPRETER_NEEDED = (*INTERPRETER_PRESENT, INTERPRETER_ABSENT)

# Published labels for whether treatment was delivered in the preferred language.
IN_PREFERRED_LANGUAGE = "Preferred Language"
NOT_IN_PREFERRED_LANGUAGE = "Not Preferred Language"

# Published categories in the outcomes report. Contacts delivered in the preferred language are
# categorised by interpreter code.
TREATED_IN_OTHER_LANGUAGE = "Non-Preferred Language"
TREATED_IN_PREFERRED_LANGUAGE = {
    "1": "Interpreter - Professional Interpreter",
    "2": "Interpreter - Family member or friend",
    "3": "Interpreter - Another Person",
    "4": "Interpreter not required",
}
TREATED_OTHERWISE = "Other"

# Published label for each discharge reason.
END_CODE_LABELS = {
    "10": "Not suitable for IAPT service - no action taken or directed back to referrer",
    "11": "Not suitable for IAPT service - signposted elsewhere with mutual agreement of patient",
    "12": "Discharged by mutual agreement following advice and support",
    "13": "Referred to another therapy service by mutual agreement",
    "14": "Suitable for IAPT service, but patient declined treatment that was offered",
    "16": "Incomplete Assessment (Patient dropped out)",
    "17": "Deceased (Seen but not taken on for a course of treatment)",
    "40": "Other",
    "42": "Other",
    "43": "Other",
    "44": "Other",
    "46": "Mutually agreed completion of treatment",
    "47": "Termination of treatment earlier than Care Professional planned",
    "48": "Termination of treatment earlier than patient requested",
    "49": "Deceased (Seen and taken on for a course of treatment)",
    "50": "Not assessed",
    "95": "Not Known (Seen but not taken on for a course of treatment)",
    "96": "Not Known (Seen and taken on for a course of treatment)",
}
REPORTED_END_CODES = tuple(code for code in END_CODE_LABELS if code != "95")

# Discharge reasons grouped by the pathway stage reached.
END_CODE_GROUPS = {
    "Referred but not seen": ("50",),
    "Seen but not taken on for a course of treatment": (
        "10",
        "11",
        "12",
        "13",
        "14",
        "16",
        "17",
        "95",
    ),
    "Seen and taken on for a course of treatment": ("46", "47", "48", "49", "96"),
    "Other": ("40", "42", "43", "44"),
}

# Age bands in years, with inclusive bounds. Out-of-range ages are treated as unknown.
AGE_BANDS = ((16, 25), (26, 44), (45, 64), (65, 120))

# The service's two waiting-time standards, in days.
SIX_WEEKS = 42
EIGHTEEN_WEEKS = 126
