"""The annotation taxonomy. Labels are stored and compared exactly as they are spelled here."""

POSITIVE = "إيجابي"
NEGATIVE = "سلبي"
NEUTRAL = "محايد"
POLARITIES = (POSITIVE, NEGATIVE, NEUTRAL)

# The eleven aspects a review can mention, mapped to their descriptions.
ASPECT_MEANINGS = {
    "النظافة": "how clean the place is",
    "الجودة": "how good the equipment, product or service is",
    "الموظفين": "the skill and manners of the staff",
    "خدمة العملاء": "how the front desk and the management treat customers",
    "الزحام": "crowds, queues and waiting",
    "السعر": "fees, discounts and whether they are worth it",
    "الموقع": "where the place is and how easy it is to reach",
    "الصيانة": "whether broken things get fixed",
    "المرافق": "extras such as parking, lockers or a pool",
    "التنوع": "how much there is to choose from",
    "ساعات العمل": "when the place opens and closes",
}
ASPECTS = tuple(ASPECT_MEANINGS)

# A labeling failure is stored as one element with a marker aspect and the failure code as its polarity.
FAILURE_MARKER = "System"
FAILURE_MARKERS = (FAILURE_MARKER, "Error")

# Status codes for labeling one review. A rejected request yields HTTP_<status>.
OK = "OK"
TIMEOUT = "TIMEOUT"
INTERNAL_ERROR = "INTERNAL_ERROR"
NO_CANDIDATES = "NO_CANDIDATES"
NO_CONTENT = "NO_CONTENT"
JSON_ERROR = "JSON_ERROR"
NOT_ARRAY = "NOT_ARRAY"
NO_VALID_ASPECTS = "NO_VALID_ASPECTS"
