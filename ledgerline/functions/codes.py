"""Code lists and display labels of the finance portal."""

from __future__ import annotations

# Statuses of a booking that count as live (not yet delivered or cancelled).
LIVE_BOOKING_STATUSES = ("enquiry", "quoted", "confirmed")
BOOKING_STATUSES = ("enquiry", "quoted", "confirmed", "delivered", "cancelled")

PAYABLE_STATUSES = ("unpaid", "partial", "paid", "void")
RECEIVABLE_STATUSES = ("open", "partial", "settled", "written_off")
TOUR_STATUSES = ("planned", "running", "closed", "cancelled")
PO_STATUSES = ("open", "closed", "cancelled")
PAYABLE_KINDS = ("booking", "operational")
INVOICE_TYPES = ("client", "visa")
DIRECTIONS = ("out", "in")
PAYMENT_METHODS = ("bank", "cash", "card", "cheque", "online")
CLIENT_TYPES = ("agency", "corporate", "direct", "ota")
ROLES = ("viewer", "clerk", "manager", "admin")
STAFF_ROLES = ("clerk", "manager", "admin")
MANAGER_ROLES = ("manager", "admin")
SENSITIVITIES = ("internal", "restricted")
RATE_TYPES = ("contracted", "group_fare", "seasonal", "promo", "ad_hoc")

# Statuses after which a bill or invoice can no longer be overdue.
CLOSED_STATUSES = ("paid", "settled", "void", "written_off")

# Bill categories of booking costs and of operating costs.
BOOKING_CATEGORIES = ("airline", "hotel", "transportation", "admission", "guide", "tour", "restaurant")
OPERATING_CATEGORIES = ("office_rental", "utilities", "salary", "office", "other")
PAYABLE_CATEGORIES = BOOKING_CATEGORIES + OPERATING_CATEGORIES

# Supplier categories.
VENDOR_CATEGORIES = ("airline", "hotel", "transportation", "admission", "guide", "tour",
                     "restaurant", "landlord", "utility", "payroll", "other")

# Document library categories.
DOCUMENT_CATEGORIES = ("manifest", "hotel_rates", "budget", "invoice", "airline", "transport",
                       "tracker", "other")

# Display labels of supplier categories (supplier directory and bookings pages).
VENDOR_CATEGORY_LABELS = {
    "airline": "Airline",
    "hotel": "Hotel",
    "transportation": "Transportation",
    "admission": "Admission / attractions",
    "guide": "Tour guide",
    "tour": "Tour operator",
    "restaurant": "Restaurant",
    "landlord": "Landlord",
    "utility": "Utility",
    "payroll": "Payroll",
    "other": "Other",
}

# Display labels of bill categories (bill lists).
PAYABLE_CATEGORY_LABELS = {
    "airline": "Airline",
    "hotel": "Hotel",
    "transportation": "Transportation",
    "admission": "Admission fee",
    "guide": "Tour guide",
    "tour": "Tours",
    "restaurant": "Restaurants",
    "office_rental": "Office rental",
    "utilities": "Utilities",
    "salary": "Employee salary",
    "office": "Office expenses",
    "other": "Other operating",
}

# Display labels of document categories.
DOCUMENT_CATEGORY_LABELS = {
    "manifest": "Passenger manifest",
    "hotel_rates": "Hotel rates / masterlist",
    "budget": "Budget sheet",
    "invoice": "Supplier invoice",
    "airline": "Airline booking",
    "transport": "Transport / transfers",
    "tracker": "Tracker",
    "other": "Other",
}

# Ordered keyword rules that guess a document category from a file name:
# the first rule with a keyword contained in the lower-cased name wins.
FILE_NAME_RULES = (
    ("manifest", ("room_arrangement", "room arrangement", "manifest", "pax")),
    ("hotel_rates", ("hotel",)),
    ("budget", ("budget",)),
    ("tracker", ("tracker",)),
    ("invoice", ("invoice", "billing")),
    ("airline", ("air", "flight")),
    ("transport", ("bus", "transfer", "coach")),
)

# Aging buckets in display order, and the two that are never displayed.
DISPLAY_BUCKETS = ("current", "1-30", "31-60", "61-90", "90+")
HIDDEN_BUCKETS = ("settled", "undated")

# Due groups of the payment schedule in display order.
DUE_GROUPS = ("Overdue", "Next 7 days", "Next 30 days", "Later")

# Largest file the document store accepts, in bytes (50 MiB).
MAX_FILE_BYTES = 52_428_800
