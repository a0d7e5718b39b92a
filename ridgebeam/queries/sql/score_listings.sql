{{priced_listings}}
