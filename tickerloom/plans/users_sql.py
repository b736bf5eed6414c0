"""DuckDB SQL equivalents of the jobs in `users`. Account changes are tested by a simple replay."""

from tickerloom.operators.users.bank_accounts import BANK_NAMES
from tickerloom.plans.common_sql import REQUESTS, stripped

_LOGINS = f"""{REQUESTS},
candidates AS (
    SELECT request_id, sent_at, unnest(profile),
           (SELECT min(user_id) FROM app_users WHERE external_id = r.profile.sub) AS id_match,
           (SELECT list(user_id) FROM app_users u WHERE u.email = r.profile.email) AS email_matches
    FROM requests r WHERE action = 'login'
),
logins AS (
    SELECT *,
           CASE WHEN coalesce(sub, '') = '' THEN 'invalid' WHEN id_match IS NOT NULL THEN 'by_id'
                WHEN coalesce(email, '') = '' THEN 'invalid'
                WHEN len(email_matches) = 1 THEN 'by_email'
                WHEN len(email_matches) > 1 THEN 'ambiguous' END AS way,
           CASE way WHEN 'by_id' THEN id_match WHEN 'by_email' THEN email_matches[1] END AS user_id
    FROM candidates
)"""


def _form_text(field_name: str) -> str:
    return stripped(f"coalesce(r.account.{field_name}, '')")


def _last(value: str, condition: str) -> str:
    return f"last({value} ORDER BY sent_at, request_id) FILTER ({condition})"


RESOLVE_IDENTITIES = f"""
WITH {_LOGINS},
proposals AS (
    SELECT DISTINCT ON (sub) sub, sent_at, request_id, split_part(email, '@', 1) AS new_name
    FROM logins WHERE way IS NULL ORDER BY sub, sent_at, request_id
),
named AS (
    SELECT DISTINCT ON (new_name) sub, new_name FROM proposals
    WHERE new_name NOT IN (SELECT username FROM app_users) ORDER BY new_name, sent_at, request_id
)
SELECT request_id, coalesce(way, if(new_name IS NULL, 'name_taken', 'new')) AS outcome, user_id,
       if(way IS NULL, new_name, username) AS username
FROM logins LEFT JOIN named USING (sub) LEFT JOIN app_users USING (user_id)
"""

REFRESH_USER_PROFILES = f"""
WITH {_LOGINS}
SELECT user_id, count(request_id) AS login_count, u.email,
       coalesce({_last("given_name", "given_name <> ''")}, u.first_name) AS first_name,
       coalesce({_last("family_name", "family_name <> ''")}, u.last_name) AS last_name,
       coalesce({_last("picture", "picture <> ''")}, u.profile_picture_url) AS profile_picture_url,
       coalesce({_last("sub", "way = 'by_email'")}, u.external_id) AS external_id,
       greatest(max(sent_at), u.last_login) AS last_login
FROM app_users u LEFT JOIN logins USING (user_id)
GROUP BY user_id, u.email, u.first_name, u.last_name, u.profile_picture_url, u.external_id,
         u.last_login
"""

LINKED_USER_GROUPS = f"""
WITH RECURSIVE traits AS (
    SELECT user_id, NULL::VARCHAR AS bank, lower({stripped("email")}) AS trait FROM app_users
    UNION ALL
    SELECT user_id, bank_name, regexp_replace(account_number, '[^0-9]', '', 'g')
    FROM bank_accounts SEMI JOIN app_users USING (user_id)
),
hubs AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY bank, trait) AS hub
    FROM traits WHERE trait <> ''
),
links(one, other) AS (SELECT user_id, hub FROM hubs UNION SELECT hub, user_id FROM hubs),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM app_users ANTI JOIN hubs h ON h.user_id = app_users.user_id
                                                           AND hub < h.user_id
    UNION
    SELECT other, origin FROM reached JOIN links ON one = user_id WHERE other > origin
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id)
"""

VALIDATE_BANK_ACCOUNTS = f"""
WITH {REQUESTS}
SELECT request_id, {_form_text("account_number")} AS account_number,
       CASE WHEN u.user_id IS NULL OR r.bank_account_id IS NULL OR b.user_id <> r.user_id
                 THEN 'owner'
            WHEN {_form_text("bank_name")} = '' THEN 'bank'
            WHEN {_form_text("account_name")} = '' THEN 'holder'
            WHEN NOT regexp_full_match({_form_text("account_number")}, '[0-9]+') THEN 'number'
            WHEN {_form_text("bank_name")} = 'other' AND {_form_text("other_bank_name")} = ''
                 THEN 'other_name' END AS reject_reason
FROM requests r LEFT JOIN app_users u ON u.user_id = r.user_id
LEFT JOIN bank_accounts b ON b.bank_account_id = r.bank_account_id
WHERE action = 'account_save'
"""

ACCOUNT_DIRECTORY = f"""
SELECT bank_account_id, user_id,
       (row_number() OVER (PARTITION BY user_id
                           ORDER BY is_default DESC, created_at DESC, bank_account_id DESC))::INT
           AS rank,
       if(bank_name = 'other' AND other_bank_name <> '', other_bank_name,
          coalesce((MAP {BANK_NAMES})[bank_name], bank_name))
           || ' - ' || account_number AS label,
       coalesce(nullif({stripped("first_name || ' ' || last_name")}, ''), username) AS owner_name,
       coalesce(nullif(profile_picture, ''), nullif(profile_picture_url, '')) AS picture
FROM bank_accounts JOIN app_users USING (user_id)
"""
