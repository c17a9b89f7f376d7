SELECT month, language_rank, preferred_lang, count_referrals FROM ($language_ranking) WHERE language_rank <= 20
