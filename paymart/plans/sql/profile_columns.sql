-- The profile of a clean row, as a select list.
coalesce(pag_pfpj, 'NOT INFORMED') AS payer_person_type, pag_age_group AS payer_age_group,
pag_regiao AS payer_region,
coalesce(rec_pfpj, 'NOT INFORMED') AS receiver_person_type, rec_age_group AS receiver_age_group,
rec_regiao AS receiver_region,
natureza AS nature, finalidade AS purpose, formainiciacao AS channel
