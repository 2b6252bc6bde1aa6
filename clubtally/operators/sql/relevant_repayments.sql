-- Each user's legs of each expense, without legs received for the whole cost.
SELECT expense_id, pos, user_id, from_user, to_user, amount FROM kept_legs
