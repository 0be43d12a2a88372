"""Generic DataFrame operators; none of them knows about travel bookings."""
