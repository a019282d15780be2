-- The names of a profile's columns.
payer_person_type, payer_age_group, payer_region, receiver_person_type, receiver_age_group, receiver_region,
nature, purpose, channel
